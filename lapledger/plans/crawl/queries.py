"""Entry points for querying the stored wiki pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import RESULT_SEASONS
from lapledger.plans.crawl import links, monitoring, stage, tables
from lapledger.plans.fetches.log import get_current_fetches
from lapledger.sources.tables import read_table
from lapledger.workspace import new_output_path, run_concurrently


def _read_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data tables on all current pages, identifying index and result tables by header keywords."""
    return tables.describe_tables(
        get_current_fetches(_read_page_fetches(spark, data_dir), "fetch_id")
    )


def html_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every data table on the current pages into one row per cell with its header, regardless of schema."""
    return tables.extract_table_cells(
        get_current_fetches(_read_page_fetches(spark, data_dir), "fetch_id")
    )


def season_links(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = RESULT_SEASONS
) -> DataFrame:
    """Parse each season's index table into numbered rounds with the absolute URL of each race report."""
    return links.extract_report_links(
        links.index_pages(_read_page_fetches(spark, data_dir), seasons)
    )


def extract_classifications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = RESULT_SEASONS,
) -> DataFrame:
    """Crawl raw race classifications from the index pages and save them by season, along with the rejects."""
    output_dir = output_dir or new_output_path(spark, "extract_classifications")
    crawl_result = links.crawl(_read_page_fetches(spark, data_dir), seasons)
    run_concurrently(
        spark,
        lambda: stage.save_classifications(crawl_result, output_dir),
        lambda: stage.save_rejects(crawl_result, output_dir),
    )
    return stage.read_classifications(spark, output_dir).drop("other_cells")


def classification_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = RESULT_SEASONS,
) -> DataFrame:
    """Publish each race's full classification as one nested JSON item, and read the feed back."""
    output_dir = output_dir or new_output_path(spark, "classification_feed")
    stage.save_feed(
        links.crawl(_read_page_fetches(spark, data_dir), seasons), output_dir
    )
    items = stage.get_feed_table(spark, output_dir).read()
    return items.selectExpr(
        "url",
        "series",
        "year",
        "race",
        "sort_array(map_keys(`table`[0])) AS header",
        "transform(`table`, record -> sort_array(map_entries(record)).value) AS records",
    )


def page_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = RESULT_SEASONS,
) -> DataFrame:
    """Report every index page, index row and report link that produced no classification, with the reason."""
    output_dir = output_dir or new_output_path(spark, "page_rejects")
    stage.save_rejects(
        links.crawl(_read_page_fetches(spark, data_dir), seasons), output_dir
    )
    return stage.get_reject_table(spark, output_dir).read()


def header_drift(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = RESULT_SEASONS
) -> DataFrame:
    """Summarize classification header usage per season to find variants that need an alias."""
    return monitoring.summarize_header_usage(
        links.crawl(_read_page_fetches(spark, data_dir), seasons).classifications
    )


def page_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare successive fetches of each page, and list the cars whose result was added, removed or changed."""
    return monitoring.diff_page_revisions(_read_page_fetches(spark, data_dir))


def crawl_depth(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = RESULT_SEASONS
) -> DataFrame:
    """Compute each page's link depth from the season indexes and identify unreachable pages."""
    return links.compute_link_depths(_read_page_fetches(spark, data_dir), seasons)
