"""Monitors scraped pages for header drift across seasons and result changes between fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from lapledger.functions.headers import KNOWN_HEADERS
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.operators.joins import sort_merge_join, lookup
from lapledger.operators.ordered import max_before, min_after, with_running_aggregates
from lapledger.plans.crawl.tables import extract_result_records, with_classification
from lapledger.plans.fetches.log import IS_SUCCESSFUL, build_fetch_ordering


def summarize_header_usage(classifications: DataFrame) -> DataFrame:
    """Summarize each header per season: its frequency, its column index range, and whether it is recognized."""
    header_usage = (
        classifications.selectExpr(
            "season", "url", "headers", "posexplode(headers) AS (col_idx, header)"
        )
        .groupBy("season", "header")
        .agg(
            expr("count_if(array_position(headers, header) = col_idx + 1) AS n_tables"),
            F.min("col_idx").alias("min_col"),
            F.max("col_idx").alias("max_col"),
            F.min("url").alias("example_url"),
        )
    )
    season_counts = classifications.groupBy("season").agg(
        count("*").alias("n_in_season")
    )
    return (
        lookup(header_usage, season_counts, ["season"])
        .withColumns(
            {
                "share": expr("n_tables / n_in_season"),
                "known": col("header").isin(KNOWN_HEADERS),
            }
        )
        .select(
            "season",
            "header",
            "n_tables",
            "share",
            "min_col",
            "max_col",
            "known",
            "example_url",
        )
    )


def _get_adjacent_versions(versions: DataFrame, urls: Groups) -> DataFrame:
    """Return ``previous_id`` and ``next_id`` for each page version, excluding pages with only one version."""
    version_key = struct("fetched_at", "fetch_id")
    ordering = build_fetch_ordering(urls, "fetch_id")
    return (
        with_running_aggregates(
            versions,
            ordering,
            previous=max_before(version_key),
            following=min_after(version_key),
        )
        .selectExpr(
            "fetch_id",
            "previous.fetch_id AS previous_id",
            "following.fetch_id AS next_id",
        )
        .filter("previous_id IS NOT NULL OR next_id IS NOT NULL")
    )


def diff_page_revisions(fetches: DataFrame) -> DataFrame:
    """Return the cars whose result was added, removed or changed between consecutive successful fetches of a page.

    Only pages with multiple versions are parsed, once per version. Each parsed row is used in two comparisons: as the
    new value against the previous version, and as the old value against the next.
    """
    versions = fetches.filter(IS_SUCCESSFUL)
    adjacent_versions = apply_per_group(versions, ["url"], _get_adjacent_versions)
    revised_pages = sort_merge_join(
        versions.select("fetch_id", "url", "html"), adjacent_versions, ["fetch_id"]
    )
    comparison_rows = (
        extract_result_records(with_classification(revised_pages))
        .filter("car_no != ''")
        .selectExpr(
            "url",
            "car_no",
            "row_idx",
            "struct(pos, laps, time_retired, points) AS result",
            "stack(2, fetch_id, previous_id, true, next_id, fetch_id, false) AS (later_id, earlier_id, is_new)",
        )
        .filter("later_id IS NOT NULL AND earlier_id IS NOT NULL")
    )
    return (
        comparison_rows.groupBy("later_id", "car_no", "url", "earlier_id")
        .agg(
            expr("min_by(result, IF(is_new, NULL, row_idx)) AS old"),
            expr("min_by(result, IF(is_new, row_idx, NULL)) AS new"),
        )
        .filter("NOT (old <=> new)")
        .selectExpr(
            "later_id AS fetch_id",
            "car_no",
            "url",
            "earlier_id AS previous_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "old.pos AS old_pos",
            "new.pos AS new_pos",
            "old.points AS old_points",
            "new.points AS new_points",
        )
    )
