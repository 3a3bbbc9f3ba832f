"""Predicts the probability of scoring points by logistic regression on grid position and recent driver form."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, expr, lit

from lapledger.domain import RACE_DRIVER_KEY
from lapledger.operators.joins import lookup
from lapledger.plans.analysis.drivers import with_recent_aggregates
from lapledger.plans.models.fitted import LAST_TRAINING_SEASON, ModelResult
from lapledger.workspace import materialize, materialize_with_metric

_RECENT_STARTS = 10
# Pseudo-count that smooths scoring rates towards the overall rate, limiting the influence of small samples.
_PRIOR_STARTS = 3


def _with_features(outcomes: DataFrame, overall_rate: float) -> DataFrame:
    """Add pre-race ``features`` and a ``baseline``: the training-set scoring rate for the same grid position."""
    grid_stats = (
        outcomes.filter("is_training")
        .groupBy("grid_place")
        .agg(count("*").alias("n_at_slot"), F.sum("label").alias("scored_at_slot"))
    )
    recent_aggregates = {
        "n_recent": count("*"),
        "scored_recently": F.sum("label"),
        "recent_gain": avg("gain"),
    }
    enriched_df = lookup(
        with_recent_aggregates(outcomes, _RECENT_STARTS, recent_aggregates),
        grid_stats,
        ["grid_place"],
    )

    def smoothed_log_odds(scored_column: str, starts_column: str) -> str:
        positives = f"coalesce({scored_column}, 0)"
        negatives = f"coalesce({starts_column} - {scored_column}, 0)"
        prior = min(max(overall_rate, 0.01), 0.99)
        return f"ln(({positives} + {_PRIOR_STARTS * prior}) / ({negatives} + {_PRIOR_STARTS * (1 - prior)}))"

    features = (
        smoothed_log_odds("scored_at_slot", "n_at_slot"),
        smoothed_log_odds("scored_recently", "n_recent"),
        "coalesce(log1p(grid_place), 0)",
        "double(grid_place IS NULL)",
        "coalesce(recent_gain, 0)",
    )
    return enriched_df.select(
        *RACE_DRIVER_KEY,
        "is_training",
        "label",
        array(*map(expr, features)).alias("features"),
        coalesce(expr("scored_at_slot / n_at_slot"), lit(overall_rate)).alias(
            "baseline"
        ),
    )


def _with_probability(features_df: DataFrame) -> DataFrame:
    vectorized_df = materialize(features_df).withColumn(
        "features", array_to_vector(col("features"))
    )
    model = LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-4).fit(
        vectorized_df.filter("is_training")
    )
    return model.transform(vectorized_df).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )


def predict_points_probability(
    starts: DataFrame, last_training_season: int = LAST_TRAINING_SEASON
) -> ModelResult:
    """Predict the scoring ``probability`` for each start in the held-out seasons, and report model and baseline MSE."""
    outcomes, overall_rate = materialize_with_metric(
        starts.filter("points IS NOT NULL").selectExpr(
            *RACE_DRIVER_KEY,
            "grid_place",
            f"season <= {last_training_season} AS is_training",
            "double(points > 0) AS label",
            "log1p(grid_place) - log1p(place) AS gain",
        ),
        expr("avg(IF(is_training, label, NULL))"),
    )
    if overall_rate in (None, 0, 1):
        # The training set is empty or contains only one class.
        constant = lit(overall_rate).cast("double")
        predictions = outcomes.withColumns(
            {"probability": constant, "baseline": constant}
        )
    else:
        predictions = _with_probability(_with_features(outcomes, overall_rate))

    test_predictions = predictions.filter("NOT is_training")
    report = test_predictions.selectExpr(
        "count(*) AS n_starts",
        "avg(pow(probability - label, 2)) AS model_mse",
        "avg(pow(baseline - label, 2)) AS baseline_mse",
    )
    return ModelResult(
        test_predictions.selectExpr(
            *RACE_DRIVER_KEY, "label = 1 AS scored", "probability"
        ),
        report,
    )
