"""Crawls from each season's index page to its race reports by joining links to the stored pages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    transform,
    try_element_at,
    when,
)

from lapledger.domain import RACE_KEY, RESULT_SEASONS, SEASON_KEY
from lapledger.functions.markup import html_links
from lapledger.functions.sharing import with_non_inlined_column
from lapledger.functions.text import null_if_empty
from lapledger.functions.urls import DEFAULT_SITES, Sites, resolve_url
from lapledger.operators.graphs import compute_hop_distances
from lapledger.operators.joins import sort_merge_join, prefilter, union_all
from lapledger.operators.picks import first_per_key
from lapledger.plans.crawl import tables
from lapledger.plans.fetches.log import (
    IS_SUCCESSFUL,
    get_current_fetches,
    get_current_or_last_failed_fetches,
)
from lapledger.sources.race_folders import filter_by_scope
from lapledger.workspace import limit_arrow_batches, materialize


@dataclass(frozen=True)
class CrawlResult:
    """The output of a crawl: ``index_pages`` and the ``reports`` they link to, each with one row per URL.

    If ``races`` is set, ``reports`` is limited to those races.
    """

    index_pages: DataFrame
    reports: DataFrame
    races: DataFrame | None = None

    @property
    def scope(self) -> DataFrame:
        """The selected races if set, otherwise every season whose index page was crawled."""
        return self.index_pages.select(SEASON_KEY) if self.races is None else self.races

    @property
    def classifications(self) -> DataFrame:
        """The reports that contain a classification."""
        return self.reports.filter("reason IS NULL").drop("reason")

    @property
    def race_pages(self) -> DataFrame:
        """The ``classifications``, with ``chosen`` flagging each race's first page by descending name, then URL."""
        # Window partitions stay small: a race has at most one page per index table.
        rank = row_number().over(
            Window.partitionBy(RACE_KEY).orderBy(desc("race"), desc("url"))
        )
        return self.classifications.withColumn("chosen", rank == 1)


def _get_stored_pages(fetches: DataFrame) -> DataFrame:
    """Return one row per URL. The HTML of error pages is set to null to avoid shuffling and parsing it."""
    return get_current_or_last_failed_fetches(
        fetches.withColumn("html", expr(f"IF({IS_SUCCESSFUL}, html, NULL)")), "fetch_id"
    )


def _is_index_url(seasons: Sequence[int], sites: Sites) -> Column:
    return sites.index_keys(col("url"))["season"].isin(list(seasons))


def index_pages(
    fetches: DataFrame,
    seasons: Sequence[int] = RESULT_SEASONS,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Return one row per stored index URL for ``seasons``.

    ``hrefs`` has one entry per data table: the link of each body row for index tables, otherwise null.
    """

    def extract_row_link(row: Column) -> Column:
        return try_element_at(F.filter(row, lambda cell: ~cell["is_header"]), lit(-1))[
            "href"
        ]

    def extract_table_links(table: Column) -> Column:
        return when(
            tables.is_index(table),
            transform(tables.get_body_rows(table), extract_row_link),
        )

    parsed_pages = tables.with_tables(
        _get_stored_pages(fetches.filter(_is_index_url(seasons, sites)))
    )
    return (
        with_non_inlined_column(
            parsed_pages, "hrefs", transform("tables", extract_table_links)
        )
        .withColumns(sites.index_keys(col("url")))
        .selectExpr("url AS index_url", *SEASON_KEY, "is_current", "hrefs")
    )


def _extract_index_rows(season_indexes: DataFrame) -> DataFrame:
    """Explode index tables into one row per round. Rounds are numbered by row position, ignoring the printed number."""
    return (
        season_indexes.selectExpr(
            "index_url", *SEASON_KEY, "posexplode(hrefs) AS (table_idx, table_hrefs)"
        )
        .selectExpr(
            "index_url",
            *SEASON_KEY,
            "table_idx",
            "posexplode(table_hrefs) AS (place, href)",
        )
        .withColumns({"round": col("place") + 1, "href": null_if_empty(col("href"))})
    )


def extract_report_links(season_indexes: DataFrame) -> DataFrame:
    """Return the rounds from ``index_pages`` that link to a report, with the report's absolute ``url``."""
    url = resolve_url(col("index_url"), col("href"))
    return (
        _extract_index_rows(season_indexes)
        .filter("href IS NOT NULL")
        .select("index_url", "table_idx", *RACE_KEY, url.alias("url"))
    )


def crawl(
    fetches: DataFrame,
    seasons: Sequence[int] = RESULT_SEASONS,
    sites: Sites = DEFAULT_SITES,
    races: DataFrame | None = None,
) -> CrawlResult:
    """Parse each linked URL once, for the first race that links to it, skipping it if ``races`` excludes that race.

    When crawling a subset of races or seasons, unrelated pages are filtered out before the shuffle.
    """
    season_indexes = materialize(index_pages(fetches, seasons, sites))
    report_links = first_per_key(
        extract_report_links(season_indexes).select("url", *RACE_KEY), ["url"], RACE_KEY
    )
    if races is not None or set(RESULT_SEASONS) - set(seasons):
        report_links = materialize(filter_by_scope(report_links, races))
        fetches = prefilter(fetches, report_links, ["url"])
    pages = sort_merge_join(
        report_links,
        _get_stored_pages(fetches).select("url", "is_current", "html"),
        ["url"],
        "left",
    )
    reason_expr = "CASE WHEN is_current IS NULL THEN 'not_stored' WHEN NOT is_current THEN 'bad_status' ELSE reason END"
    reports = tables.with_classification(pages).selectExpr(
        *RACE_KEY,
        "substring_index(url, '/', -1) AS race",
        "url",
        "headers",
        "records",
        f"{reason_expr} AS reason",
    )
    return CrawlResult(season_indexes, materialize(reports), races)


def rejects(crawl_result: CrawlResult) -> DataFrame:
    """Return every index page, index row and link that produced no classification, with the ``reason``."""
    link_columns = ["url", *RACE_KEY]
    invalid_indexes = crawl_result.index_pages.filter(
        "size(array_compact(hrefs)) = 0"
    ).selectExpr(
        "index_url AS url",
        *SEASON_KEY,
        "IF(is_current, 'no_index_table', 'bad_status') AS reason",
    )
    unlinked_rounds = _extract_index_rows(crawl_result.index_pages).filter(
        "href IS NULL"
    )
    duplicate_links = (
        extract_report_links(crawl_result.index_pages)
        .select(link_columns)
        .exceptAll(crawl_result.reports.select(link_columns))
    )
    all_rejects = union_all(
        crawl_result.reports.filter("reason IS NOT NULL").select(
            *link_columns, "reason"
        ),
        duplicate_links.selectExpr("*", "'repeated_link' AS reason"),
        unlinked_rounds.selectExpr(
            "index_url AS url", *RACE_KEY, "'no_link' AS reason"
        ),
        invalid_indexes,
    )
    return filter_by_scope(all_rejects, crawl_result.races)


def compute_link_depths(
    fetches: DataFrame,
    seasons: Sequence[int] = RESULT_SEASONS,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Compute each current page's minimum link depth from the index pages of ``seasons``, and its inbound link count."""
    limit_arrow_batches(fetches.sparkSession)
    url = col("url")
    targets = array_except(
        transform(html_links(col("html")), lambda href: resolve_url(url, href)),
        array(url),
    )
    is_seed = _is_index_url(seasons, sites)
    pages = materialize(
        get_current_fetches(fetches, "fetch_id").select(
            url.alias("node"), targets.alias("targets"), is_seed.alias("is_seed")
        )
    )
    inlink_counts = (
        pages.select(explode("targets").alias("node")).groupBy("node").count()
    )
    return sort_merge_join(
        compute_hop_distances(pages), inlink_counts, ["node"], "left"
    ).selectExpr("node AS url", "depth", "coalesce(count, 0) AS n_inlinks")
