"""Entry points for data quality checks on the row feeds."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.cleaning.car_numbers import get_latest_listings
from lapledger.plans.feeds.merge import Feeds
from lapledger.plans.quality import consistency, names, reconciliation
from lapledger.sources.tables import read_table


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the calendar with both feeds to show which races have stops, results, both or neither."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("race_calendar", "pit_stops", "result_rows")
    )
    return reconciliation.compute_race_coverage(*tables)


def unmatched_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drivers and classified cars dropped by the join on car number, with the reason."""
    return reconciliation.find_unmatched_rows(Feeds.read(spark, data_dir))


def number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate car numbers within a race, which make the join fan out or match the wrong driver."""
    return reconciliation.find_duplicate_car_numbers(Feeds.read(spark, data_dir))


def match_driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names in classifications to registered driver ids, tolerating case, accents and typos."""
    drivers = get_latest_listings(read_table(spark, data_dir, "driver_entries"))
    return names.match_names(read_table(spark, data_dir, "result_rows"), drivers)


def suggest_number_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing override rules for seasons in which a driver raced under an unexpected car number."""
    return names.find_missing_overrides(
        read_table(spark, data_dir, "result_rows"),
        get_latest_listings(read_table(spark, data_dir, "driver_entries")),
        read_table(spark, data_dir, "number_overrides"),
    )


def classification_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every classification for one winner, a base time, unique car numbers and non-decreasing finish times."""
    return consistency.check_classifications(read_table(spark, data_dir, "result_rows"))


def stop_sequence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers whose stop count in a race is wrong because of missing or duplicate stop messages."""
    return consistency.check_stop_sequences(read_table(spark, data_dir, "pit_stops"))


def first_stops_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's first 100 stops, as a request without pagination would, and the number truncated."""
    return consistency.get_first_stops(read_table(spark, data_dir, "pit_stops"))
