"""Writes the output of the crawl and pit stop stages as the per-race CSV files that the folder merge reads.

Each file is stored as a row of one table, shaped like ``data_files``, to avoid creating millions of small files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_sort,
    col,
    collect_list,
    concat,
    current_timestamp,
    format_string,
    lit,
    regexp_replace,
    size,
)

from lapledger.domain import RACE_KEY, RACE_SCHEMA, SEASON_KEY, SERIES_DRIVER_KEY
from lapledger.functions.csv_text import format_csv
from lapledger.operators.joins import lookup, union_all
from lapledger.plans.archive.contents import SUMMARY_HEADERS
from lapledger.plans.crawl.links import CrawlResult
from lapledger.plans.timing import payloads
from lapledger.plans.timing.stage import summarize_declared_rounds
from lapledger.sources.race_folders import PartitionedRaceTable
from lapledger.sources.tables import table_path

_SCHEMA = f"path string, source string, {RACE_SCHEMA}, n_records bigint, content string, modified_at timestamp"


def _render_csv_files(
    tables: DataFrame, source: str, name_suffix: Column, start: str = ""
) -> DataFrame:
    """Render each row's ``headers`` and ``records`` as a CSV file, with ``start`` prepended to its content."""
    return tables.select(
        format_string(
            f"data/%s/%d/{source}_%d_%s.csv", *RACE_KEY, name_suffix.cast("string")
        ).alias("path"),
        lit(source).alias("source"),
        *RACE_KEY,
        size("records").cast("bigint").alias("n_records"),
        concat(lit(start), format_csv(array_prepend("records", col("headers")))).alias(
            "content"
        ),
        current_timestamp().alias("modified_at"),
    )


def _build_summary_tables(summaries: DataFrame) -> DataFrame:
    # A median of whole milliseconds has at most four decimal places in seconds.
    median = regexp_replace(
        col("median_pit_seconds").cast("decimal(20,4)").cast("string"), "0{1,3}$", ""
    )
    record = array(
        "driver_id",
        col("n_pitstops").cast("string"),
        median,
        col("driver_number").cast("string"),
    )
    tables = summaries.groupBy(RACE_KEY).agg(
        array_sort(collect_list(record)).alias("records")
    )
    return tables.withColumn("headers", lit(list(SUMMARY_HEADERS.values())))


def save_race_files(
    crawl_result: CrawlResult, parsed: DataFrame, output_dir: str
) -> DataFrame:
    """Save one ``WIKI`` file per crawled race and one ``API`` file per race in the ``parsed`` responses.

    Writes to the ``data_files`` table in ``output_dir``, replacing all existing files for the same series and seasons.
    Returns the updated table.
    """
    summaries = lookup(
        summarize_declared_rounds(parsed),
        payloads.extract_driver_numbers(parsed),
        SERIES_DRIVER_KEY,
    )
    files = union_all(
        _render_csv_files(
            crawl_result.race_pages.filter("chosen"),
            "WIKI",
            col("race"),
            start="\N{ZERO WIDTH NO-BREAK SPACE}",
        ),
        _render_csv_files(_build_summary_tables(summaries), "API", col("season")),
    )
    table = PartitionedRaceTable(
        files.sparkSession, table_path(output_dir, "data_files"), _SCHEMA
    )
    table.replace(
        files,
        union_all(crawl_result.scope, payloads.stop_pages(parsed))
        .select(SEASON_KEY)
        .distinct(),
    )
    return table.read()
