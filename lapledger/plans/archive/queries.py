"""Query entry points for a data folder of per-race CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, transform

from lapledger.domain import RACE_KEY
from lapledger.functions.headers import RESULT_FIELDS, unknown_cells
from lapledger.plans.archive import catalog, contents, legacy_export, stage
from lapledger.plans.merging import export
from lapledger.plans.merging.join import MERGED_COLUMNS
from lapledger.sources.tables import read_table, save_table
from lapledger.workspace import materialize, new_output_path


def _read_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_files")


def _read_number_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_overrides")


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover race files, parse source, season and round from their paths, and select one per race and source."""
    return catalog.build_catalog(_read_data_files(spark, data_dir))


def unmatched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the race files that have no matching file from the other source."""
    return catalog.unpaired_files(_read_data_files(spark, data_dir))


def csv_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each race file by its own header into a long-format cell table. Lines with extra fields are quarantined."""
    parsed_files = materialize(
        contents.parse_files(
            catalog.get_race_files(_read_data_files(spark, data_dir)).select(
                "path", "content"
            )
        )
    )
    long_lines = parsed_files.select("path", explode("long_lines").alias("fields"))
    save_table(
        long_lines, output_dir or new_output_path(spark, "csv_cells"), "long_lines"
    )
    return contents.explode_cells(parsed_files)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for every race file, and flag those that differ from their header's most common type."""
    column_stats = materialize(
        contents.column_types(
            contents.parse_files(
                catalog.get_race_files(_read_data_files(spark, data_dir))
            )
        )
    )
    return contents.with_most_common_type(column_stats).select(
        "path",
        "col_idx",
        "header",
        "n_values",
        "n_nulls",
        "inferred_type",
        "usual_type",
        "deviates",
    )


def union_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the selected classification files by column name, handling renamed, reordered, added and missing columns."""
    records = contents.extract_classification_records(
        contents.parse_files(
            catalog.get_selected_files(_read_data_files(spark, data_dir))
        )
    )
    unmapped_cells = unknown_cells(col("other_cells"))
    extra_fields = transform(
        unmapped_cells, lambda cell: concat_ws("=", cell["header"], cell["value"])
    )
    return records.select(
        *RACE_KEY, "row_idx", *RESULT_FIELDS, extra_fields.alias("extra")
    )


def file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the folder before merging, and quarantine unusable or incomplete race files with one row per error."""
    files = _read_data_files(spark, data_dir)
    file_errors = stage.find_file_errors(files, stage.parse_selected_files(files))
    return save_table(
        file_errors,
        output_dir or new_output_path(spark, "file_rejects"),
        "file_quarantine",
    )


def merge_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair each race's two files, clean both and join them on car number. Unpaired and invalid files are reported."""
    output_dir = output_dir or new_output_path(spark, "merge_sources")
    outputs = stage.merge_folder(
        _read_data_files(spark, data_dir),
        _read_number_overrides(spark, data_dir),
        output_dir,
    )
    return outputs.merged.select(MERGED_COLUMNS)


def merged_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_headers: Sequence[str] = (),
) -> DataFrame:
    """Export the merged table as sorted CSV in the layout that analysts expect, and read it back."""
    merged = materialize(
        stage.merge_files(
            _read_data_files(spark, data_dir), _read_number_overrides(spark, data_dir)
        )
    )
    output_dir = output_dir or new_output_path(spark, "merged_csv_export")
    return export.read_with_line_numbers(
        export.write_merged_export(merged, output_dir, extra_headers)
    )


def merge_sources_legacy_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each series' merged CSV, matching the legacy output field for field, and read the lines back."""
    path = f"{output_dir or new_output_path(spark, 'merge_sources_legacy_export')}/legacy_merged_csv"
    parsed_files = contents.parse_files(
        catalog.get_paired_files(_read_data_files(spark, data_dir))
    )
    legacy_export.write_legacy_export(
        parsed_files, _read_number_overrides(spark, data_dir), path
    )
    return legacy_export.read_lines(spark, path)
