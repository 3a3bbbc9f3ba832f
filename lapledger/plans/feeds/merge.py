"""Joins each driver's pit stops to their classification row on race and car number."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import RACE_KEY, RACE_CAR_KEY, RACE_DRIVER_KEY
from lapledger.operators.groups import Groups
from lapledger.operators.joins import sort_merge_join, lookup
from lapledger.plans.cleaning import results
from lapledger.plans.cleaning.car_numbers import get_latest_listings, with_car_numbers
from lapledger.plans.cleaning.stops import summarize_stops
from lapledger.sources.tables import declared_columns, read_table

MERGED_SCHEMA = (
    "series string, season int, round int, driver_id string, row_idx int, driver_number int, n_pitstops bigint, "
    "median_pit_seconds double, position string, place int, grid_place int, constructor string, laps int, "
    "finish_kind string, finish_seconds double, finish_status string, points decimal(6,2)"
)


@dataclass(frozen=True)
class Feeds:
    """The pit stop and result feeds, plus the current register and override rules that map drivers to car numbers."""

    stop_messages: DataFrame
    result_rows: DataFrame
    register: DataFrame
    overrides: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        """Read the feeds from the input tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "pit_stops"),
            read_table(spark, data_dir, "result_rows"),
            get_latest_listings(read_table(spark, data_dir, "driver_entries")),
            read_table(spark, data_dir, "number_overrides"),
        )


def get_drivers_with_stops(feeds: Feeds) -> DataFrame:
    """Return the drivers with at least one pit stop in each race, with their car numbers."""
    drivers = (
        feeds.stop_messages.filter("driver_id IS NOT NULL")
        .select(RACE_DRIVER_KEY)
        .distinct()
    )
    return with_car_numbers(drivers, feeds.register, feeds.overrides)


def summarize_stops_with_car_numbers(feeds: Feeds) -> DataFrame:
    """Return the rows of ``get_drivers_with_stops`` with their stop counts and durations."""
    return with_car_numbers(
        summarize_stops(feeds.stop_messages), feeds.register, feeds.overrides
    )


def merged(feeds: Feeds, drop_result_copies: bool = False) -> DataFrame:
    """Join stop summaries to cleaned results on race and car number, returning all matches as ``MERGED_SCHEMA``."""
    cleaned = results.clean_results(feeds.result_rows, drop_result_copies)
    joined = sort_merge_join(
        summarize_stops_with_car_numbers(feeds), cleaned, RACE_CAR_KEY
    )
    return joined.transform(declared_columns, MERGED_SCHEMA)


def with_first_result(drivers: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Join each row to the first cleaned result for its race and car number.

    Results are deduplicated before the join to prevent fan-out on repeated car numbers. Both
    sides grow with the data, so a sort-merge join is used.
    """
    # This form computes finish times with a join, which the optimizer prunes for the many analyses that don't use them.
    cleaned = results.clean_races(result_rows, Groups(RACE_KEY))
    return lookup(
        drivers,
        results.deduplicate_by_car(cleaned).hint("merge"),
        RACE_CAR_KEY,
        "inner",
    )


def starts(feeds: Feeds) -> DataFrame:
    """Build the base dataset for analyses: the merged row with the lowest ``row_idx`` per race and driver."""
    return with_first_result(summarize_stops_with_car_numbers(feeds), feeds.result_rows)


def get_starts_without_stop_times(feeds: Feeds) -> DataFrame:
    """Return the rows of ``starts`` without the expensive stop count and duration aggregates."""
    return with_first_result(get_drivers_with_stops(feeds), feeds.result_rows)
