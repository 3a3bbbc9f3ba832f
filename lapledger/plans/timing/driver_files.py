"""Runs the stop stage using two-column driver CSV files from earlier runs instead of the API's driver listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from lapledger.domain import SERIES_DRIVER_KEY, STOP_SEASONS
from lapledger.functions.headers import cell
from lapledger.functions.numbers import whole_number
from lapledger.functions.text import regexp_extract_or_null
from lapledger.functions.urls import DEFAULT_SITES, Sites
from lapledger.operators.joins import lookup
from lapledger.operators.picks import latest_per_key
from lapledger.plans.archive.contents import parse_files
from lapledger.plans.timing import payloads, stage
from lapledger.sources.tables import save_table
from lapledger.workspace import materialize, run_concurrently

MISSING_FILES_TABLE = "missing_driver_files"


def _extract_driver_register(parsed_files: DataFrame) -> DataFrame:
    """Extract each driver's car number, resolving columns by header and keeping the last record for duplicate IDs."""
    headers = col("headers")
    record = col("record")
    driver_records = (
        parsed_files.selectExpr("*", "posexplode(records) AS (place, record)")
        .withColumn("driver_id", cell(headers, record, "DriverId"))
        .withColumn(
            "driver_number", whole_number(cell(headers, record, "DriverNumber"))
        )
        .filter("driver_id IS NOT NULL")
    )
    return latest_per_key(driver_records, SERIES_DRIVER_KEY, ["path", "place"]).select(
        *SERIES_DRIVER_KEY, "driver_number"
    )


def summarize_with_driver_files(
    responses: DataFrame,
    files: DataFrame,
    output_dir: str,
    seasons: Sequence[int] = STOP_SEASONS,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Save and return the stop summaries, with a ``listed`` flag for drivers found in their series' driver file.

    ``files`` must have ``path`` and ``content`` columns. Files matching ``{series}/drivers.csv`` are read but never
    modified. A series without a driver file produces no rows and is recorded in ``MISSING_FILES_TABLE``.
    """
    spark = responses.sparkSession
    driver_files = files.withColumn(
        "series", regexp_extract_or_null(col("path"), r"([^/]+)/drivers\.csv\z")
    ).filter("series IS NOT NULL")
    parsed_files = materialize(
        parse_files(driver_files.select("series", "path", "content"))
    )
    driver_numbers = materialize(_extract_driver_register(parsed_files))
    series_with_file = parsed_files.select("series").distinct()

    season_responses = payloads.filter_responses_by_kind(
        stage.filter_by_seasons(responses, seasons, sites), ["last", "stops"], sites
    )
    matched_responses = lookup(
        season_responses, series_with_file, ["series"], "semi"
    ).select(responses.columns)
    run_concurrently(
        spark,
        lambda: stage.run_stop_stage(
            matched_responses, output_dir, seasons, sites, drivers=driver_numbers
        ),
        lambda: save_table(
            season_responses.select("series").subtract(series_with_file),
            output_dir,
            MISSING_FILES_TABLE,
        ),
    )
    summaries = stage.get_summary_table(spark, output_dir).read().drop("load_no")
    flagged_summaries = lookup(
        summaries,
        driver_numbers.selectExpr(*SERIES_DRIVER_KEY, "true AS listed"),
        SERIES_DRIVER_KEY,
    )
    return flagged_summaries.withColumn("listed", isnotnull("listed"))
