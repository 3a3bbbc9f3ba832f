"""Extracts data tables and their records from HTML pages.

A page's tables stay in one nested column until the final step, so filtering and indexing them needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from lapledger.functions.headers import (
    RESULT_FIELDS,
    label_cells,
    find_other_indexes,
    find_result_indexes,
)
from lapledger.functions.markup import html_tables
from lapledger.functions.sharing import with_non_inlined_column
from lapledger.workspace import limit_arrow_batches

# CSS classes that identify data tables, and header keywords that distinguish season indexes from race results.
DATA_TABLE_CLASS = "wikitable"
SORTABLE_CLASS = "sortable"
INDEX_KEYWORD = "Report"
LAPS_KEYWORD = "Laps"
POINTS_KEYWORDS = ["Points", "Pts."]


def _has_class(table: Column, name: str) -> Column:
    return array_contains(split(table["classes"], r"\s+"), name)


def is_index(table: Column) -> Column:
    """Check whether a table lists a season's races."""
    return _has_class(table, SORTABLE_CLASS) & array_contains(
        table["tokens"], INDEX_KEYWORD
    )


def is_result(table: Column) -> Column:
    """Check whether a table is a race classification."""
    return array_contains(table["tokens"], LAPS_KEYWORD) & arrays_overlap(
        table["tokens"], lit(POINTS_KEYWORDS)
    )


def get_body_rows(table: Column) -> Column:
    """Return a table's rows, excluding the first (headers) and the last (source note)."""
    return F.slice(table["rows"], 2, greatest(size(table["rows"]) - 2, lit(0)))


def _table_to_records(table: Column) -> Column:
    """Return ``headers`` and ``records``, keeping only body rows with one cell per header to exclude note rows."""
    headers = F.filter(get(table["rows"], 0), lambda cell: cell["is_header"])["text"]
    rows = F.filter(
        get_body_rows(table), lambda row: (size(row) > 0) & (size(row) == size(headers))
    )
    return struct(
        headers.alias("headers"),
        transform(rows, lambda row: row["text"]).alias("records"),
    )


def with_tables(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with an array of its data ``tables``. HTML without a table is not sent to the Python UDF."""
    limit_arrow_batches(pages.sparkSession)
    html = col("html")
    tables = html_tables(when(html.rlike("(?i)<table"), html))
    data_tables = F.filter(tables, lambda table: _has_class(table, DATA_TABLE_CLASS))
    return with_non_inlined_column(pages, "tables", data_tables).drop("html")


def explode_tables(parsed_pages: DataFrame) -> DataFrame:
    """Explode the output of ``with_tables`` into one row per ``table``, with a zero-based ``table_idx``."""
    return parsed_pages.select(
        "*", posexplode("tables").alias("table_idx", "table")
    ).drop("tables")


def describe_tables(pages: DataFrame) -> DataFrame:
    """Return the size and type of each data table."""
    table = col("table")
    return explode_tables(with_tables(pages)).select(
        "url",
        "table_idx",
        _has_class(table, SORTABLE_CLASS).alias("sortable"),
        size(table["rows"]).alias("n_rows"),
        size(flatten(table["rows"])).alias("n_cells"),
        is_index(table).alias("is_index"),
        is_result(table).alias("is_result"),
    )


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Flatten the records of all data tables into one row per cell, with its header."""
    return (
        explode_tables(with_tables(pages))
        .select("url", "table_idx", inline(array(_table_to_records(col("table")))))
        .selectExpr(
            "url", "table_idx", "headers", "posexplode(records) AS (row_idx, record)"
        )
        .selectExpr(
            "url",
            "table_idx",
            "headers",
            "row_idx",
            "posexplode(record) AS (col_idx, value)",
        )
        .selectExpr(
            "url",
            "table_idx",
            "row_idx",
            "col_idx",
            "headers[col_idx] AS header",
            "value",
        )
    )


def with_classification(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the ``headers`` and ``records`` of its last non-empty result table.

    If there is no such table, both are null and ``reason`` gives the cause.
    """
    non_empty_results = F.filter("results", lambda result: size(result["records"]) > 0)
    reason_expr = """CASE WHEN size(tables) = 0 THEN 'no_table'
                     WHEN size(results) = 0 THEN 'no_result_table'
                     WHEN records IS NULL THEN 'empty_table' END"""
    return (
        with_tables(pages)
        .withColumn(
            "results", transform(F.filter("tables", is_result), _table_to_records)
        )
        .select("*", inline(array(try_element_at(non_empty_results, lit(-1)))))
        .withColumn("reason", expr(reason_expr))
        .drop("tables", "results")
    )


def extract_result_records(tables: DataFrame) -> DataFrame:
    """Flatten ``headers`` and ``records``, from either a page or a file, into one row per record.

    Each row has ``row_idx``, the raw text of each classification field, and the remaining cells as ``other_cells``.
    """
    headers = col("headers")
    return (
        tables.withColumn("indexes", find_result_indexes(headers))
        .withColumn("others", find_other_indexes(headers, col("indexes")))
        .selectExpr("*", "posexplode(records) AS (row_idx, record)")
        .selectExpr(
            "*",
            *(
                f"get(record, indexes[{field_idx}]) AS {field}"
                for field_idx, field in enumerate(RESULT_FIELDS)
            ),
        )
        .withColumn("other_cells", label_cells(headers, col("record"), col("others")))
        .drop("headers", "records", "record", "indexes", "others")
    )
