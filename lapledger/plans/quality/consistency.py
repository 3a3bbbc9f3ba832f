"""Internal consistency checks for each feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, expr

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY
from lapledger.functions.urls import PAGE_SIZE
from lapledger.operators.groups import Groups, apply_per_group, with_group_aggregates
from lapledger.operators.ordered import (
    order_by_number,
    max_before,
    with_running_aggregates,
)
from lapledger.operators.picks import top_n_per_key
from lapledger.plans.cleaning.results import clean_races
from lapledger.plans.cleaning.stops import deduplicate_stops

_ROWS_PER_SLICE = 20_000


def _check_races(result_rows: DataFrame, races: Groups) -> DataFrame:
    finish_time_expr = (
        "IF(finish_kind IN ('absolute', 'gap'), finish_ms, NULL) AS timed_ms"
    )
    cleaned = clean_races(result_rows, races)
    results = races.reusable(
        cleaned.selectExpr(
            *RACE_KEY,
            "row_idx",
            "position",
            "driver_number",
            "points",
            "base_ms",
            finish_time_expr,
        )
    )
    return (
        with_running_aggregates(
            results,
            order_by_number(races, "row_idx", _ROWS_PER_SLICE),
            slowest_above_ms=max_before("timed_ms"),
        )
        .groupBy(RACE_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(position = '1') AS n_winners"),
            expr("count(base_ms) > 0 AS has_base_time"),
            expr("count_if(driver_number IS NULL) AS n_unnumbered"),
            expr("count(driver_number) - count(DISTINCT driver_number) AS n_repeated"),
            expr("count_if(points IS NULL) AS n_bad_points"),
            expr("count_if(timed_ms < slowest_above_ms) AS n_inversions"),
        )
    )


def check_classifications(result_rows: DataFrame) -> DataFrame:
    """Check each race for one winner, a base time, unique car numbers, parseable points and non-decreasing times."""
    pass_condition = "n_winners = 1 AND has_base_time AND n_unnumbered + n_repeated + n_bad_points + n_inversions = 0"
    return apply_per_group(result_rows, RACE_KEY, _check_races).withColumn(
        "passed", expr(pass_condition)
    )


def _count_stop_numbers(messages: DataFrame, races: Groups) -> DataFrame:
    return (
        deduplicate_stops(messages)
        .withColumn("number", expr("IF(stop_no >= 1, stop_no, NULL)"))
        .groupBy(*races.key, "driver_id")
        .agg(
            expr("count(*) AS n_stops"),
            expr("count_if(number IS NULL) AS n_unnumbered"),
            expr("coalesce(max(number), 0) - count(DISTINCT number) AS n_missing"),
            expr("count(number) - count(DISTINCT number) AS n_doubled"),
        )
    )


def check_stop_sequences(messages: DataFrame) -> DataFrame:
    """Return the drivers whose stops in a race are not numbered consecutively from 1."""
    counts = apply_per_group(
        messages.filter("driver_id IS NOT NULL"), RACE_KEY, _count_stop_numbers
    )
    return counts.filter("n_unnumbered + n_missing + n_doubled > 0")


def get_first_stops(messages: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return each race's earliest ``limit`` stops, with the number of truncated stops as ``n_cut``."""
    order_by = [asc_nulls_last("stopped_at"), "stop_id"]

    def limit_stops_per_race(df: DataFrame, races: Groups) -> DataFrame:
        stops = deduplicate_stops(df)
        if not races.hot:
            # Each sort buffers all rows in its task, so reuse a single sort for both counting and ranking.
            stops = stops.sortWithinPartitions(*RACE_KEY, *order_by)
        return top_n_per_key(
            with_group_aggregates(stops, races, n_stops=count("*")),
            RACE_KEY,
            order_by,
            limit,
            "stop_rank",
        )

    first_stops = apply_per_group(messages, RACE_KEY, limit_stops_per_race)
    return first_stops.selectExpr(
        "stop_id",
        *RACE_DRIVER_KEY,
        "stop_rank",
        f"greatest(n_stops - {limit}, 0) AS n_cut",
    )
