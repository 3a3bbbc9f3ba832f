"""Reads and writes the crawl stage's outputs: classifications as CSV by season, their JSON feed, and the rejects.

Each write overwrites only the data within the crawl's scope.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, to_json

from lapledger.domain import RACE_KEY, RACE_SCHEMA
from lapledger.functions.headers import LABELLED_CELLS_SCHEMA, RESULT_FIELDS
from lapledger.functions.sharing import with_non_inlined_column
from lapledger.plans.crawl.links import CrawlResult, rejects
from lapledger.plans.crawl.tables import extract_result_records
from lapledger.sources.race_folders import PartitionedRaceTable

_PAGE_SCHEMA = f"{RACE_SCHEMA}, race string, url string"


def _get_classification_table(
    spark: SparkSession, output_dir: str
) -> PartitionedRaceTable:
    cell_schema = ", ".join(
        f"{field} string" for field in [*RESULT_FIELDS, "other_cells"]
    )
    return PartitionedRaceTable(
        spark,
        f"{output_dir}/classifications",
        f"{_PAGE_SCHEMA}, row_idx int, {cell_schema}",
        "csv",
    )


def get_feed_table(spark: SparkSession, output_dir: str) -> PartitionedRaceTable:
    """Return the table of JSON feed items."""
    schema = f"{_PAGE_SCHEMA}, year int, table array<map<string, string>>"
    return PartitionedRaceTable(
        spark, f"{output_dir}/classification_feed", schema, "json"
    )


def get_page_table(spark: SparkSession, output_dir: str) -> PartitionedRaceTable:
    """Return the table that stores ``CrawlResult.race_pages`` for the merge stage, with one nested row per page."""
    schema = f"{_PAGE_SCHEMA}, chosen boolean, headers array<string>, records array<array<string>>"
    return PartitionedRaceTable(spark, f"{output_dir}/race_pages", schema)


def get_reject_table(spark: SparkSession, output_dir: str) -> PartitionedRaceTable:
    """Return the table of pages and links that produced no data."""
    return PartitionedRaceTable(
        spark,
        f"{output_dir}/page_rejects",
        f"url string, {RACE_SCHEMA}, reason string",
        bucketed=False,
    )


def save_classifications(found: CrawlResult, output_dir: str) -> None:
    """Save the classification records as CSV.

    Columns vary between pages but the CSV schema is fixed, so cells outside the eight standard fields are serialized
    as JSON in the last column.
    """
    records = extract_result_records(found.classifications).withColumn(
        "other_cells", to_json("other_cells")
    )
    _get_classification_table(records.sparkSession, output_dir).replace(
        records, found.scope
    )


def read_classifications(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the saved classification records for all races."""
    records = _get_classification_table(spark, output_dir).read()
    return records.withColumn(
        "other_cells", from_json("other_cells", LABELLED_CELLS_SCHEMA)
    )


def save_feed(found: CrawlResult, output_dir: str) -> None:
    """Save one JSON line per race page, with its records in ``table`` as header-to-text maps."""
    first_header_indexes = expr(
        "transform(array_distinct(headers), name -> int(array_position(headers, name) - 1))"
    )
    record_map_expr = "map_from_entries(transform(leftmost, index -> struct(headers[index], record[index])))"
    items = with_non_inlined_column(
        found.classifications, "leftmost", first_header_indexes
    ).selectExpr(
        *RACE_KEY,
        "season AS year",
        "race",
        "url",
        f"transform(records, record -> {record_map_expr}) AS `table`",
    )
    get_feed_table(items.sparkSession, output_dir).replace(items, found.scope)


def save_race_pages(found: CrawlResult, output_dir: str) -> None:
    """Save the race pages for the merge stage."""
    get_page_table(found.reports.sparkSession, output_dir).replace(
        found.race_pages, found.scope
    )


def save_rejects(found: CrawlResult, output_dir: str) -> None:
    """Save the pages and links that produced no data."""
    get_reject_table(found.reports.sparkSession, output_dir).replace(
        rejects(found), found.scope
    )


ALL_OUTPUTS = (save_classifications, save_feed, save_race_pages, save_rejects)
