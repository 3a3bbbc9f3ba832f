"""Models normal pit stop duration to impute durations that could not be parsed.

Log duration is modelled as a linear function of pit lane length, plus a circuit effect and a series effect. The
effects are fitted on sums per series and circuit, so the stops are grouped only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
)

from lapledger.domain import RACE_KEY
from lapledger.functions.times import to_seconds
from lapledger.operators.joins import lookup
from lapledger.operators.picks import latest_per_key
from lapledger.plans.cleaning.stops import IS_NORMAL_STOP
from lapledger.plans.models.fitted import LAST_TRAINING_SEASON, ModelResult
from lapledger.workspace import materialize

# Pseudo-count of zero-residual stops that shrinks each effect towards zero.
_PRIOR_STOPS = 10


def _with_effect(df: DataFrame, effects: DataFrame, join_key: str) -> DataFrame:
    joined = lookup(df, effects, [join_key])
    return joined.withColumn("estimate", expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )


def _estimate_log_seconds(
    test_df: DataFrame, train_df: DataFrame, linear_estimate: Column
) -> DataFrame:
    """Add ``estimate`` to ``test_df``: ``linear_estimate`` plus each effect, fitted sequentially to the residuals."""
    group_stats = train_df.groupBy("series", "circuit_id", "pit_lane_m").agg(
        count("*").alias("n"), F.sum("log_seconds").alias("total")
    )
    group_stats = materialize(group_stats.withColumn("estimate", linear_estimate))
    test_df = test_df.withColumn("estimate", linear_estimate)
    for key in ("circuit_id", "series"):
        effects = group_stats.groupBy(key).agg(
            expr(f"sum(total - n * estimate) / (sum(n) + {_PRIOR_STOPS}) AS effect")
        )
        group_stats = _with_effect(group_stats, effects, key)
        test_df = _with_effect(test_df, effects, key)
    return test_df


def impute_durations(
    stops: DataFrame,
    calendar: DataFrame,
    circuits: DataFrame,
    last_training_season: int = LAST_TRAINING_SEASON,
) -> ModelResult:
    """Return each held-out stop's observed ``seconds`` and ``predicted`` duration, coalesced into ``filled``.

    The report compares the model's MAE on normal stops with a baseline that always predicts the training median.
    """
    race_circuits = lookup(
        latest_per_key(calendar, RACE_KEY, ["race_id"]), circuits, ["circuit_id"]
    )
    enriched_stops = materialize(
        lookup(stops, race_circuits, RACE_KEY).select(
            "stop_id",
            "series",
            "circuit_id",
            "pit_lane_m",
            to_seconds(col("duration_ms")).alias("seconds"),
            expr(f"{IS_NORMAL_STOP} AS is_normal"),
            expr(f"season <= {last_training_season} AS is_training"),
        )
    )
    train_df = enriched_stops.filter("is_training AND is_normal").withColumn(
        "log_seconds", log("seconds")
    )
    train_stats = train_df.selectExpr(
        "regr_slope(log_seconds, pit_lane_m) AS slope",
        "regr_intercept(log_seconds, pit_lane_m) AS intercept",
        "avg(log_seconds) AS mean",
        "percentile_approx(seconds, 0.5) AS median",
        "min(seconds) AS shortest",
        "max(seconds) AS longest",
    ).first()
    slope, intercept, mean, median, min_seconds, max_seconds = (
        lit(value).cast("double") for value in train_stats
    )

    linear_estimate = coalesce(intercept + slope * col("pit_lane_m"), mean)
    predictions = _estimate_log_seconds(
        enriched_stops.filter("NOT is_training"), train_df, linear_estimate
    ).withColumn(
        "predicted", least(greatest(exp("estimate"), min_seconds), max_seconds)
    )
    report = predictions.filter("is_normal").select(
        expr("count(*) AS n_stops"),
        expr("avg(abs(predicted - seconds)) AS model_mae"),
        avg(F.abs(median - col("seconds"))).alias("baseline_mae"),
    )
    imputed_df = predictions.selectExpr(
        "stop_id", "seconds", "predicted", "coalesce(seconds, predicted) AS filled"
    )
    return ModelResult(imputed_df, report)
