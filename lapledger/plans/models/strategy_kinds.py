"""Clusters pit strategies using k-means on the number and timing of each finisher's stops."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from lapledger.domain import RACE_DRIVER_KEY
from lapledger.plans.models.fitted import ModelResult
from lapledger.workspace import materialize, materialize_with_metric, run_concurrently

_FEATURES = ["n_cuts", "first_share", "last_share"]
_N_RESTARTS = 4


def _fit_best_kmeans(weighted_points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit with several seeds and return the lowest-cost model, since k-means only converges to a local optimum."""
    fit_tasks = (
        partial(
            KMeans(
                k=n_clusters,
                weightCol="count",
                initSteps=4,
                maxIter=100,
                tol=1e-3,
                seed=seed,
            ).fit,
            weighted_points,
        )
        for seed in range(_N_RESTARTS)
    )
    return min(
        run_concurrently(weighted_points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def cluster_strategies(
    starts_with_pit_laps: DataFrame, n_clusters: int = 4
) -> ModelResult:
    """Assign a ``cluster`` to each classified finisher who pitted, and report each cluster's size and centroid."""
    finishers, stddevs = materialize_with_metric(
        starts_with_pit_laps.filter("place IS NOT NULL AND size(cuts) > 0").selectExpr(
            *RACE_DRIVER_KEY,
            "size(cuts) AS n_cuts",
            "array_min(cuts) / laps AS first_share",
            "array_max(cuts) / laps AS last_share",
        ),
        array(*map(stddev_pop, _FEATURES)),
    )
    scaled_features = [
        col(name) / stddev for name, stddev in zip(_FEATURES, stddevs) if stddev
    ]
    if scaled_features:
        features = array_to_vector(array(*scaled_features))
        # Fit on distinct points weighted by count. Lap-count ratios repeat, so there are far fewer points than starts.
        weighted_points = materialize(
            finishers.groupBy(_FEATURES).count().sort(_FEATURES)
        ).withColumn("features", features)
        predictions = _fit_best_kmeans(weighted_points, n_clusters).transform(
            finishers.withColumn("features", features)
        )
    else:
        predictions = finishers.withColumn("prediction", lit(0))

    assignments = predictions.selectExpr(*finishers.columns, "prediction AS cluster")
    centroid_exprs = (avg(name).alias(name) for name in _FEATURES)
    return ModelResult(
        assignments,
        assignments.groupBy("cluster").agg(
            count("*").alias("n_starts"), *centroid_exprs
        ),
    )
