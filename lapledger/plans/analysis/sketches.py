"""Approximate aggregations using fixed-size sketches, for metrics that are too expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from lapledger.functions.times import to_seconds
from lapledger.plans.cleaning.stops import with_duration_ms

# Bounds the relative rank error of a quantile at 1/10,000.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog with 2^15 registers has a standard error of 0.6 percent.
_LOG2_REGISTERS = 15
# Enough counters to keep the count error below 0.1 percent of the total row count.
_STATUS_COUNTERS = 4_000


def estimate_duration_quantiles(
    stop_messages: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate stop duration percentiles per season. Each estimate is an observed duration."""
    estimates = percentile_approx(
        "duration_ms", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        with_duration_ms(stop_messages)
        .select("stop_id", "season", "duration_ms")
        .distinct()
        .filter("duration_ms IS NOT NULL")
        .groupBy("season")
        .agg(
            count("*").alias("n_stops"),
            map_from_arrays(lit(list(percents)), estimates).alias("estimates"),
        )
        .select("season", "n_stops", explode("estimates").alias("pct", "duration_ms"))
        .select(
            "season", "pct", "n_stops", to_seconds(col("duration_ms")).alias("seconds")
        )
    )


def driver_sketches(stop_messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of drivers per season. IDs are hashed first because sketches skip empty strings."""
    drivers = stop_messages.filter("driver_id IS NOT NULL")
    return drivers.groupBy("season").agg(
        hll_sketch_agg(xxhash64("driver_id"), _LOG2_REGISTERS).alias("sketch")
    )


def estimate_cumulative_drivers(sketches: DataFrame) -> DataFrame:
    """Estimate per-season and cumulative distinct driver counts. The window runs over one sketch per season."""
    return sketches.selectExpr(
        "season",
        "hll_sketch_estimate(sketch) AS n_drivers",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY season)) AS n_drivers_to_date",
    )


def find_frequent_statuses(
    typed_results: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find finish statuses with an estimated share of at least ``min_share``, in one pass with bounded memory."""
    top_k_expr = (
        f"approx_top_k(finish_status, {int(2 / min_share)}, {_STATUS_COUNTERS})"
    )
    return (
        typed_results.selectExpr(
            "count(finish_status) AS n_total", f"{top_k_expr} AS commonest"
        )
        .selectExpr("inline(commonest) AS (status, n_estimate)", "n_total")
        .filter(
            col("status").isNotNull()
            & (col("n_estimate") >= min_share * col("n_total"))
        )
    )
