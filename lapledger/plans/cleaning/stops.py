"""Cleans pit stop messages and aggregates them per race and driver.

A feed may deliver the same message multiple times, so rows are deduplicated by ``stop_id``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY, RACE_SCHEMA
from lapledger.functions.times import stop_duration_ms, to_seconds
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.operators.picks import first_per_key
from lapledger.operators.quantiles import MEDIAN, compute_exact_quantiles

SUMMARY_SCHEMA = (
    f"{RACE_SCHEMA}, driver_id string, n_pitstops bigint, median_pit_seconds double"
)
# Excludes repairs, race suspensions and timing errors.
IS_NORMAL_STOP = "duration_ms > 0 AND duration_ms < 60000"
# Most durations are within a few seconds of each other, so hot groups need narrow range buckets.
DURATION_SLICE_MS = 100


@cache
def _duration_ms_expr() -> Column:
    return stop_duration_ms(col("duration"))


def with_duration_ms(messages: DataFrame) -> DataFrame:
    """Add ``duration_ms``, which is null where ``duration`` cannot be parsed."""
    return messages.withColumn("duration_ms", _duration_ms_expr())


def deduplicate_stops(messages: DataFrame) -> DataFrame:
    """Keep one row per stop. The key includes the race, so input already partitioned by race needs no shuffle."""
    return first_per_key(messages, ["stop_id", *RACE_KEY], ["stop_id"])


def get_distinct_stops(messages: DataFrame) -> DataFrame:
    """Return deduplicated stops with ``duration_ms``."""
    return deduplicate_stops(with_duration_ms(messages))


def _summarize_with_collect_set(messages: DataFrame) -> DataFrame:
    """Deduplicate and summarize stops in a single aggregation. Only suitable for drivers with few messages."""
    middle_pair_sum = "get(readable, int((size(readable) - 1) DIV 2)) + get(readable, int(size(readable) DIV 2))"
    all_positive = "size(readable) = n_pitstops AND get(readable, 0) > 0"
    return (
        with_duration_ms(messages)
        # Spark sorts the rows for this aggregation, which is much faster with a numeric leading key.
        .groupBy(xxhash64(*RACE_DRIVER_KEY), *RACE_DRIVER_KEY)
        .agg(expr("collect_set(struct(stop_id, duration_ms)).duration_ms AS each_ms"))
        .selectExpr(
            "*",
            "bigint(size(each_ms)) AS n_pitstops",
            "sort_array(array_compact(each_ms)) AS readable",
        )
        .selectExpr(
            *RACE_DRIVER_KEY,
            "n_pitstops",
            f"({middle_pair_sum}) / 2 AS median_pit_ms",
            f"IF({all_positive}, aggregate(readable, 0L, (total, ms) -> total + ms), NULL) AS total_pit_ms",
        )
    )


def _summarize_drivers(messages: DataFrame, drivers: Groups) -> DataFrame:
    if not drivers.hot:
        return _summarize_with_collect_set(messages)
    stops = drivers.reusable(
        get_distinct_stops(messages).select(*RACE_DRIVER_KEY, "duration_ms")
    )
    totals = stops.groupBy(RACE_DRIVER_KEY).agg(
        expr("count(*) AS n_pitstops"),
        expr(
            "IF(min(coalesce(duration_ms, 0)) > 0, sum(duration_ms), NULL) AS total_pit_ms"
        ),
    )
    medians = compute_exact_quantiles(
        stops, RACE_DRIVER_KEY, "duration_ms", DURATION_SLICE_MS, median_pit_ms=MEDIAN
    )
    return totals.join(medians, RACE_DRIVER_KEY, "left")


def _summarize_races(messages: DataFrame, races: Groups) -> DataFrame:
    """Summarize stops, checking for driver skew only in hot races because counting rows per race is much cheaper."""
    return (
        apply_per_group(messages, RACE_DRIVER_KEY, _summarize_drivers)
        if races.hot
        else _summarize_with_collect_set(messages)
    )


def summarize_stops(messages: DataFrame) -> DataFrame:
    """Compute ``n_pitstops`` (including unparseable stops) and the exact median parsed duration per race and driver.

    The median is returned as ``median_pit_ms`` and ``median_pit_seconds``. ``total_pit_ms`` is the total pit lane time,
    and is null unless every stop has a positive duration. Stops with a null ``driver_id`` are excluded.
    """
    summaries = apply_per_group(
        messages.filter("driver_id IS NOT NULL"), RACE_KEY, _summarize_races
    )
    return summaries.withColumn("median_pit_seconds", to_seconds(col("median_pit_ms")))
