"""Parses CSV files whose headers vary from file to file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    expr,
    forall,
    mode,
    size,
    when,
)

from lapledger.domain import RACE_KEY
from lapledger.functions.csv_text import csv_lines
from lapledger.functions.headers import cell
from lapledger.functions.numbers import (
    PLAIN_DECIMAL_PATTERN,
    SIGNED_INTEGER_PATTERN,
    plain_decimal,
    whole_number,
)
from lapledger.functions.sharing import with_non_inlined_column
from lapledger.operators.joins import lookup
from lapledger.plans.crawl.tables import extract_result_records

# Maps column names to their headers in a stop summary file.
SUMMARY_HEADERS = {
    "driver_id": "DriverId",
    "n_pitstops": "NPitstops",
    "median_pit_seconds": "MedianPitStopDuration",
    "driver_number": "DriverNumber",
}


def parse_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``headers``, ``records`` and ``long_lines`` (lines with more fields than the header).

    Empty strings in records become null. Short records are not padded; their missing values read as null.
    """
    data_lines = "slice(lines, 2, size(lines))"
    valid_lines = f"filter({data_lines}, line -> size(line) <= size(lines[0]))"
    records = f"transform({valid_lines}, line -> transform(line, text -> IF(text = '', NULL, text)))"
    long_lines = f"filter({data_lines}, line -> size(line) > size(lines[0]))"
    tokenized_files = with_non_inlined_column(files, "lines", csv_lines(col("content")))
    return (
        with_non_inlined_column(tokenized_files, "records", expr(records))
        .selectExpr("*", "get(lines, 0) AS headers", f"{long_lines} AS long_lines")
        .drop("content", "lines")
    )


def explode_cells(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per cell, with ``row_idx``, ``col_idx``, ``header`` and ``value``."""
    return (
        parsed_files.selectExpr("*", "posexplode(records) AS (row_idx, record)")
        .selectExpr("*", "posexplode(headers) AS (col_idx, header)")
        .selectExpr("*", "get(record, col_idx) AS value")
        .drop("headers", "records", "long_lines", "record")
    )


def extract_classification_records(parsed_files: DataFrame) -> DataFrame:
    """Extract raw rows from the parsed classification files, aligning columns by header."""
    return extract_result_records(
        parsed_files.filter("source = 'WIKI'").select(*RACE_KEY, "headers", "records")
    )


def extract_summary_records(parsed_files: DataFrame) -> DataFrame:
    """Extract typed rows from the parsed summary files, aligning columns by header."""
    raw_values = {
        name: cell(col("headers"), col("record"), header)
        for name, header in SUMMARY_HEADERS.items()
    }
    return (
        parsed_files.filter("source = 'API'")
        .withColumn("record", explode("records"))
        .select(
            *RACE_KEY,
            raw_values["driver_id"].alias("driver_id"),
            whole_number(raw_values["n_pitstops"]).cast("bigint").alias("n_pitstops"),
            plain_decimal(raw_values["median_pit_seconds"]).alias("median_pit_seconds"),
            whole_number(raw_values["driver_number"]).alias("driver_number"),
        )
    )


def inferred_type(values: Column) -> Column:
    """Infer a type from an array of strings as a CSV reader would. Any null promotes integers to floats."""
    non_null_values = array_compact(values)
    return (
        when(size(non_null_values) == 0, "empty")
        .when(
            forall(values, lambda value: value.rlike(SIGNED_INTEGER_PATTERN)), "integer"
        )
        .when(
            forall(non_null_values, lambda value: value.rlike(PLAIN_DECIMAL_PATTERN)),
            "float",
        )
        .otherwise("text")
    )


def explode_columns(parsed_files: DataFrame) -> DataFrame:
    """Explode files that have records into one row per column, with ``col_idx``, ``header`` and ordered ``values``."""
    return (
        parsed_files.filter("size(records) > 0")
        .selectExpr("*", "posexplode(headers) AS (col_idx, header)")
        .selectExpr(
            "*", "transform(records, record -> get(record, col_idx)) AS `values`"
        )
        .drop("headers", "records", "long_lines")
    )


def column_types(parsed_files: DataFrame) -> DataFrame:
    """Return the non-null count, null count and ``inferred_type`` for each column of each file."""
    return explode_columns(parsed_files).select(
        "path",
        "source",
        "col_idx",
        "header",
        expr("bigint(size(array_compact(`values`))) AS n_values"),
        expr("bigint(size(`values`) - size(array_compact(`values`))) AS n_nulls"),
        inferred_type(col("values")).alias("inferred_type"),
    )


def with_most_common_type(column_stats: DataFrame) -> DataFrame:
    """Add the most common type per source and header to ``column_types`` output, flagging mismatches in ``deviates``."""
    most_common_types = column_stats.groupBy("source", "header").agg(
        mode("inferred_type", deterministic=True).alias("usual_type")
    )
    return lookup(column_stats, most_common_types, ["source", "header"]).withColumn(
        "deviates", expr("inferred_type != usual_type")
    )
