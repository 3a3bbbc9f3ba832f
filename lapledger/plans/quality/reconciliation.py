"""Reconciles the feeds with the calendar and with each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, count_distinct, expr, sort_array

from lapledger.domain import RACE_KEY, RACE_CAR_KEY
from lapledger.operators.groups import Groups, apply_per_group, with_group_aggregates
from lapledger.operators.joins import union_all
from lapledger.plans.cleaning.results import with_typed_cells
from lapledger.plans.feeds.merge import Feeds, get_drivers_with_stops
from lapledger.workspace import materialize


def compute_race_coverage(
    calendar: DataFrame, stop_messages: DataFrame, result_rows: DataFrame
) -> DataFrame:
    """Report whether each race in any of the three tables is scheduled and which feeds contain it."""
    combined_df = union_all(
        calendar.select(*RACE_KEY, "race_id", "race_name"),
        stop_messages.groupBy(RACE_KEY).agg(count_distinct("stop_id").alias("n_stops")),
        result_rows.groupBy(RACE_KEY).agg(count("*").alias("n_results")),
    )
    state = """CASE WHEN n_stops > 0 AND n_results > 0 THEN 'paired'
                    WHEN n_stops > 0 THEN 'stops_only'
                    WHEN n_results > 0 THEN 'results_only'
                    ELSE 'neither' END"""
    return (
        combined_df.groupBy(RACE_KEY)
        .agg(
            expr("count(race_id) > 0 AS scheduled"),
            expr("max_by(race_name, race_id) AS race_name"),
            expr("coalesce(max(n_stops), 0) AS n_stops"),
            expr("coalesce(max(n_results), 0) AS n_results"),
        )
        .withColumn("state", expr(state))
    )


def _union_merge_inputs(feeds: Feeds) -> DataFrame:
    """Union both inputs to the merge, tagging each row with its join ``side``."""
    return union_all(
        get_drivers_with_stops(feeds).selectExpr(
            *RACE_CAR_KEY, "'stops' AS side", "driver_id"
        ),
        with_typed_cells(feeds.result_rows).selectExpr(
            *RACE_CAR_KEY, "'results' AS side", "row_idx"
        ),
    )


def _find_unmatched_in_races(sides: DataFrame, races: Groups) -> DataFrame:
    # Bitmask of the join sides present in a group: 1 = stops, 2 = results, 3 = both.
    side_mask = expr("bit_or(IF(side = 'stops', 1, 2))")
    flagged_df = with_group_aggregates(
        with_group_aggregates(sides, races, in_race=side_mask),
        races.divided_by("driver_number"),
        with_number=side_mask,
    )
    return flagged_df.filter(
        "in_race = 3 AND (driver_number IS NULL OR with_number != 3)"
    )


def find_unmatched_rows(feeds: Feeds) -> DataFrame:
    """Return unmatched drivers and result rows, with the ``reason``, for races present in both feeds."""
    return apply_per_group(
        materialize(_union_merge_inputs(feeds)), RACE_KEY, _find_unmatched_in_races
    ).selectExpr(
        *RACE_KEY,
        "side",
        "driver_id",
        "row_idx",
        "driver_number",
        "IF(driver_number IS NULL, 'no_number', 'no_partner') AS reason",
    )


def find_duplicate_car_numbers(feeds: Feeds) -> DataFrame:
    """Return car numbers shared by multiple drivers or result rows in a race, with the merged row count for each."""
    sides = _union_merge_inputs(feeds).filter("driver_number IS NOT NULL")
    return (
        sides.groupBy(RACE_CAR_KEY)
        .agg(
            count("driver_id").alias("n_drivers"),
            count("row_idx").alias("n_results"),
            sort_array(collect_list("driver_id")).alias("driver_ids"),
        )
        .filter("n_drivers > 1 OR n_results > 1")
        .withColumn("n_merged", expr("n_drivers * n_results"))
    )
