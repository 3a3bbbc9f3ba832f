"""Exports the merged CSV in the legacy format, for consumers that need bug-for-bug compatibility.

The legacy tooling handled a single series, so each series is exported separately. Columns are ordered by first
appearance across races. Besides applying the text rules in ``functions.legacy``, it inferred column types per file:

- Any blank promotes an integer column to float, so ``4`` is written ``4.0``, and 25 points become ``25.0``, then 250.
- A column that is float or missing in any race of a series, and never text, is float for the whole series.
- Markers such as ``n/a`` count as blank, a blank position is written ``nan``, and blank car numbers match each other.
- Lap counts are stored as signed 8-bit integers, so 200 overflows to -56.
- Times are summed in floating point and written with the resulting rounding error.

Where the legacy tooling would have failed, such as on a blank lap count, the row is kept and the field is left empty.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    get,
    lit,
    pmod,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from lapledger.domain import RACE_KEY
from lapledger.functions.cells import clean_position
from lapledger.functions.csv_text import csv_line
from lapledger.functions.headers import RESULT_HEADERS, cell
from lapledger.functions.legacy import parse_legacy_finish, legacy_points
from lapledger.functions.numbers import SIGNED_INTEGER_PATTERN, whole_number
from lapledger.functions.sharing import with_non_inlined_column
from lapledger.operators.groups import Groups, with_group_aggregates
from lapledger.operators.joins import sort_merge_join, lookup, union_all
from lapledger.plans.archive.contents import SUMMARY_HEADERS, inferred_type
from lapledger.plans.cleaning.car_numbers import apply_overrides
from lapledger.plans.merging.export import RACE_HEADERS, with_line_numbers
from lapledger.sources import filesystem
from lapledger.sources.tables import create_empty_df
from lapledger.workspace import materialize

# Strings that pandas reads as missing values by default.
NULL_MARKERS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
]
# Page headers that the legacy tooling renamed or dropped.
_HEADER_RENAMES = {"Pos.": "Position", "Laps 1": "Laps", "Pts.": "Points"}
_DROPPED_HEADERS = ["No.", "Start"]

_LINE_ORDER = [*RACE_KEY, "first_of_number", "summary_idx", "row_idx"]

# For each source, all rows of a race come from a single file.
_FILE_GROUPS = Groups(RACE_KEY, hot=False)
_MISSING_CAR_NUMBER = -1


def _format_float(number: Column) -> Column:
    """Format a double in its shortest decimal form, without scientific notation."""
    decimal_string = number.cast("string").cast("decimal(38,22)").cast("string")
    return regexp_replace(
        when(number == 0, "0.0").otherwise(decimal_string), r"(?<=\d)0+$", ""
    )


def _apply_inferred_types(parsed_files: DataFrame) -> DataFrame:
    """Infer each file's column ``types`` and reformat its ``records`` to match."""

    def replace_null_markers(record: Column) -> Column:
        return transform(record, lambda text: when(~text.isin(NULL_MARKERS), text))

    def infer_column_type(_: Column, index: Column) -> Column:
        return inferred_type(transform("records", lambda record: get(record, index)))

    def format_value(text: Column, data_type: Column) -> Column:
        return (
            when(data_type == "integer", text.try_cast("bigint").cast("string"))
            .when(data_type == "float", _format_float(text.try_cast("double")))
            .otherwise(text)
        )

    normalized_files = parsed_files.withColumn(
        "records", transform("records", replace_null_markers)
    )
    typed_files = with_non_inlined_column(
        normalized_files, "types", transform("headers", infer_column_type)
    )
    records = transform(
        "records", lambda record: zip_with(record, "types", format_value)
    )
    return with_non_inlined_column(typed_files, "records", records).select(
        "source", *RACE_KEY, "headers", "types", "records"
    )


def _explode_records(
    files: DataFrame, index_column: str, field_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode files into one row per record, with its position in ``index_column`` and a string column per field."""
    field_columns = {
        name: cell(col("headers"), col("record"), *aliases)
        for name, aliases in field_aliases.items()
    }
    return files.selectExpr(
        "*", f"posexplode(records) AS ({index_column}, record)"
    ).withColumns(field_columns)


def _cell(header: Column, value: Column, data_type: Column) -> Column:
    return struct(
        header.alias("header"),
        value.cast("string").alias("value"),
        data_type.alias("type"),
    )


def _build_cells(replacements: Mapping[str, tuple[Column, str | None]]) -> Column:
    """Build a record's cells in file order. ``replacements`` maps output headers to a new value and optional type."""

    def build_output_cell(header: Column, index: Column) -> Column:
        n_prior_occurrences = size(
            F.filter(F.slice("headers", 1, index), lambda other: other == header)
        )
        placeholder_name = when(header == "", concat_ws(" ", lit("Unnamed:"), index))
        deduplicated_name = when(
            n_prior_occurrences > 0, concat_ws(".", header, n_prior_occurrences)
        )
        name = coalesce(
            placeholder_name,
            deduplicated_name,
            *(when(header == old, new) for old, new in _HEADER_RENAMES.items()),
            header,
        )
        return _cell(name, get("record", index), get("types", index))

    def apply_replacement(raw: Column) -> Column:
        new_cells = (
            when(
                raw["header"] == header,
                _cell(raw["header"], value, lit(new_type) if new_type else raw["type"]),
            )
            for header, (value, new_type) in replacements.items()
        )
        return coalesce(*new_cells, raw)

    return transform(
        F.filter(
            transform("headers", build_output_cell),
            lambda raw: ~raw["header"].isin(_DROPPED_HEADERS),
        ),
        apply_replacement,
    )


def _summaries(files: DataFrame, overrides: DataFrame) -> DataFrame:
    field_aliases = {name: [header] for name, header in SUMMARY_HEADERS.items()}
    records = _explode_records(
        files.where(array_contains("headers", "DriverNumber")),
        "summary_idx",
        field_aliases,
    )
    car_summaries = apply_overrides(
        records.withColumn("driver_number", whole_number(col("driver_number"))),
        overrides,
    ).select(
        *RACE_KEY,
        "summary_idx",
        coalesce("driver_number", lit(_MISSING_CAR_NUMBER)).alias("car"),
        _build_cells({"DriverNumber": (col("driver_number"), None)}).alias(
            "summary_cells"
        ),
    )
    # Output follows the summary file's order, except that rows with the same car number are grouped together.
    return with_group_aggregates(
        car_summaries,
        _FILE_GROUPS.divided_by("car"),
        first_of_number=F.min("summary_idx"),
    )


def _with_time_text(df: DataFrame) -> DataFrame:
    """Replace ``time_retired`` with seconds or a status. The order of float additions reproduces legacy rounding."""
    finish = parse_legacy_finish(col("time_retired"))
    parsed_finishes = df.withColumns(
        {
            "kind": finish.kind,
            "whole": finish.whole_seconds,
            "rest": finish.rest_ms / 1000,
            "status": finish.status,
        }
    )
    base_time = expr(
        "min_by(IF(kind = 'absolute', whole + rest, NULL), IF(position = '1', row_idx, NULL))"
    )
    finish_time = expr(
        "CASE kind WHEN 'absolute' THEN whole + rest WHEN 'gap' THEN base + whole + rest END"
    )
    timed_results = with_group_aggregates(
        with_group_aggregates(parsed_finishes, _FILE_GROUPS, base=base_time),
        _FILE_GROUPS,
        slowest=F.max(finish_time),
    )
    seconds = when(col("kind") == "lapped", col("slowest")).otherwise(finish_time)
    return timed_results.withColumn(
        "time_retired", coalesce(_format_float(seconds), "status")
    )


def _clean_classifications(files: DataFrame) -> DataFrame:
    records = _explode_records(
        files.where(array_contains("headers", "No.")), "row_idx", RESULT_HEADERS
    )
    timed_results = _with_time_text(
        records.withColumn("position", coalesce(clean_position(col("pos")), lit("nan")))
    )
    replacements = {
        "Position": (col("position"), "text"),
        "Laps": (pmod(whole_number(col("laps")) + 128, lit(256)) - 128, "text"),
        "Time/Retired": (col("time_retired"), "text"),
        "Points": (legacy_points(col("points")), "text"),
    }
    car_number = coalesce(whole_number(col("car_no")), lit(_MISSING_CAR_NUMBER))
    return timed_results.select(
        *RACE_KEY,
        "row_idx",
        car_number.alias("car"),
        _build_cells(replacements).alias("result_cells"),
    )


def _infer_series_layouts(lines: DataFrame) -> DataFrame:
    """Return each series' ``columns`` in order of first appearance, flagging those the union of races promotes to float."""
    races = lines.groupBy(RACE_KEY).agg(first("cells").alias("cells"))
    race_counts = races.groupBy("series").agg(count("*").alias("n_races"))
    return (
        races.selectExpr(*RACE_KEY, "posexplode(cells) AS (place, cell)")
        .groupBy("series", "cell.header")
        .agg(
            expr("min(struct(season, round, place)) AS first_seen"),
            expr("count_if(cell.type = 'integer') AS n_integer"),
            expr("bool_or(cell.type = 'text') AS has_text"),
        )
        .join(race_counts, "series")
        .withColumn("floats", expr("n_integer < n_races AND NOT has_text"))
        .groupBy("series")
        .agg(
            expr(
                "sort_array(collect_list(struct(first_seen, header, floats))) AS columns"
            )
        )
    )


def _format_field(column: Column) -> Column:
    matched_cell = get(
        "cells", (array_position("cells.header", column["header"]) - 1).cast("int")
    )
    needs_float_suffix = (
        column["floats"] | (matched_cell["type"] == "float")
    ) & matched_cell["value"].rlike(SIGNED_INTEGER_PATTERN)
    return when(needs_float_suffix, concat(matched_cell["value"], lit(".0"))).otherwise(
        matched_cell["value"]
    )


def write_legacy_export(
    parsed_files: DataFrame, overrides: DataFrame, path: str
) -> None:
    """Export the parsed paired files, partitioned into one ``series=...`` folder per series.

    Concatenating a partition's files in name order gives that series' CSV. Only the first file has the header.
    """
    typed_files = _apply_inferred_types(parsed_files)
    summaries = _summaries(typed_files.where("source = 'API'"), overrides)
    joined = sort_merge_join(
        summaries,
        _clean_classifications(typed_files.where("source = 'WIKI'")),
        [*RACE_KEY, "car"],
    )
    key_cells = array(
        *(
            _cell(lit(RACE_HEADERS[name]), col(name), lit("text"))
            for name in ("season", "round")
        )
    )
    lines = materialize(
        joined.select(
            *_LINE_ORDER,
            concat("summary_cells", "result_cells", key_cells).alias("cells"),
        )
    )
    layouts = materialize(_infer_series_layouts(lines))
    records = lookup(lines, layouts, ["series"]).select(
        *_LINE_ORDER, transform("columns", _format_field).alias("fields")
    )
    # A header row has a null season, so it sorts before the records of its series.
    sorted_lines = union_all(
        records, layouts.selectExpr("series", "columns.header AS fields")
    ).orderBy(_LINE_ORDER)
    sorted_lines.select("series", csv_line(col("fields"))).write.partitionBy(
        "series"
    ).mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every exported ``line`` with its ``series`` and ``line_no``. The header is line 1."""
    if not any(
        name.startswith("series=") for name in filesystem.list_names(spark, path)
    ):
        return create_empty_df(spark, "series string, line_no bigint, line string")
    lines = spark.read.schema("line string, series string").text(path, lineSep="\n")
    return with_line_numbers(lines).select("series", "line_no", "line")
