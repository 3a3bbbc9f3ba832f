"""Entry points for cleaning the row feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.domain import RACE_KEY
from lapledger.functions.times import stop_duration_ms, to_seconds
from lapledger.plans.cleaning import car_numbers, legacy_results, results
from lapledger.sources.tables import read_table, save_table
from lapledger.workspace import new_output_path


def clean_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each pit stop's duration into seconds. Unparseable values become null."""
    raw_durations = (
        read_table(spark, data_dir, "pit_stops")
        .select("stop_id", "duration")
        .distinct()
    )
    return raw_durations.withColumn(
        "seconds", to_seconds(stop_duration_ms(col("duration")))
    )


def clean_result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip footnotes from positions and points, fill missing points and cast the numeric columns."""
    typed_rows = results.with_typed_cells(read_table(spark, data_dir, "result_rows"))
    return typed_rows.select(
        "result_id",
        "position",
        "place",
        "points",
        "driver_number",
        "laps",
        "grid_place",
    )


def classify_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each finish cell as a race time, laps behind, gap or status, and parse its numeric value."""
    return results.with_typed_cells(read_table(spark, data_dir, "result_rows")).select(
        "result_id",
        "finish_kind",
        to_seconds(col("stated_ms")).alias("seconds"),
        "laps_behind",
        "finish_status",
    )


def clean_classifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse classification rows, resolve gaps against each race's winning time, and report races that lack one."""
    rows = read_table(spark, data_dir, "result_rows")
    output_dir = output_dir or new_output_path(spark, "clean_classifications")
    save_table(
        results.races_without_base_time(rows), output_dir, "races_without_base_time"
    )
    finish_columns = ["finish_kind", "finish_seconds", "finish_status"]
    return results.clean_results(rows).select(
        *RACE_KEY,
        "row_idx",
        "position",
        "driver_number",
        "laps",
        "points",
        *finish_columns
    )


def clean_classifications_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points and finish times with the legacy rules, preserving their bugs to match published figures."""
    cleaned = legacy_results.clean_results_by_legacy_rules(
        read_table(spark, data_dir, "result_rows")
    )
    return cleaned.select("result_id", "points", "finish_seconds", "finish_status")


def compat_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how points and times differ between the legacy and corrected rules, per series and season."""
    return legacy_results.summarize_rule_differences(
        read_table(spark, data_dir, "result_rows")
    )


def effective_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the car number per season for each driver with a pit stop."""
    return car_numbers.resolve_numbers_by_season(
        read_table(spark, data_dir, "pit_stops"),
        car_numbers.get_latest_listings(read_table(spark, data_dir, "driver_entries")),
        read_table(spark, data_dir, "number_overrides"),
    )


def driver_number_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated register listings into validity periods for each driver's listed number."""
    return car_numbers.build_number_history(
        read_table(spark, data_dir, "driver_entries")
    )
