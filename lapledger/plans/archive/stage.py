"""Validates and merges a data folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    explode,
    lit,
    size,
    when,
)

from lapledger.domain import RACE_KEY
from lapledger.functions.headers import find_result_indexes
from lapledger.operators.joins import union_all
from lapledger.plans.archive import catalog, contents
from lapledger.plans.cleaning.results import races_without_base_time
from lapledger.plans.merging.join import merge_races
from lapledger.sources.tables import save_table
from lapledger.workspace import materialize, run_concurrently

_REQUIRED_FIELDS = ["pos", "car_no", "laps", "time_retired", "points"]


@dataclass(frozen=True)
class MergeOutputs:
    """The saved results of merging a data folder."""

    merged: DataFrame
    unpaired_summary_files: DataFrame
    unpaired_classification_files: DataFrame
    faults: DataFrame


def parse_selected_files(files: DataFrame) -> DataFrame:
    """Parse the selected files and materialize the result for reuse."""
    return materialize(contents.parse_files(catalog.get_selected_files(files)))


def _is_missing_required_column() -> Column:
    headers = col("headers")
    is_missing_summary_column = (
        size(array_except(lit(list(contents.SUMMARY_HEADERS.values())), headers)) > 0
    )
    is_missing_result_column = array_contains(
        find_result_indexes(headers, _REQUIRED_FIELDS), -1
    )
    return when(col("source") == "API", is_missing_summary_column).otherwise(
        is_missing_result_column
    )


def find_file_errors(files: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Return one row per unusable or incomplete race file and ``reason``. ``parsed_files`` holds the selected files."""
    unselected_files = catalog.build_catalog(files).filter("NOT chosen")
    content_errors = array(
        when(size("long_lines") > 0, "long_line"),
        when(size("records") == 0, "no_records").when(
            _is_missing_required_column(), "missing_column"
        ),
    )
    races_missing_base_time = races_without_base_time(
        contents.extract_classification_records(parsed_files)
    )
    files_missing_base_time = parsed_files.filter("source = 'WIKI'").join(
        races_missing_base_time, RACE_KEY, "semi"
    )
    return union_all(
        unselected_files.selectExpr(
            "path",
            f"IF({catalog.HAS_RACE}, 'superseded', 'bad_key') AS reason",
            "source",
        ),
        parsed_files.select(
            "path", explode(array_compact(content_errors)).alias("reason"), "source"
        ),
        files_missing_base_time.selectExpr(
            "path", "'no_base_time' AS reason", "source"
        ),
    )


def _merge_parsed(parsed_files: DataFrame, overrides: DataFrame) -> DataFrame:
    return merge_races(
        contents.extract_summary_records(parsed_files),
        contents.extract_classification_records(parsed_files),
        overrides,
    )


def merge_files(files: DataFrame, overrides: DataFrame) -> DataFrame:
    """Build the merged table for all races that have files from both sources."""
    return _merge_parsed(
        contents.parse_files(catalog.get_paired_files(files)), overrides
    )


def merge_folder(
    files: DataFrame, overrides: DataFrame, output_dir: str
) -> MergeOutputs:
    """Save the merged table, unpaired files and validation errors. An invalid file never blocks the others."""
    spark = files.sparkSession
    parsed_files, unpaired_files = run_concurrently(
        spark,
        lambda: parse_selected_files(files),
        lambda: save_table(catalog.unpaired_files(files), output_dir, "unpaired_files"),
    )
    merged, file_errors = run_concurrently(
        spark,
        lambda: save_table(
            _merge_parsed(
                parsed_files.join(unpaired_files, RACE_KEY, "anti"), overrides
            ),
            output_dir,
            "merged",
        ),
        lambda: save_table(
            find_file_errors(files, parsed_files), output_dir, "file_quarantine"
        ),
    )
    return MergeOutputs(
        merged,
        unpaired_files.filter("source = 'API'"),
        unpaired_files.filter("source = 'WIKI'"),
        file_errors,
    )
