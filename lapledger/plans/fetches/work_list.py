"""Determines which URLs a run requires and which of them still need to be fetched."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from lapledger.domain import RESULT_SEASONS, STOP_SEASONS
from lapledger.functions.urls import DEFAULT_SITES, DRIVER_OFFSETS, Sites
from lapledger.operators.joins import union_all
from lapledger.operators.ranges import explode_range
from lapledger.plans.fetches.log import IS_SUCCESSFUL


def _explode_ints(numbers: Sequence[int]) -> Column:
    return explode(lit(list(numbers)).cast("array<int>"))


def build_required_urls(
    championships: DataFrame,
    round_counts: DataFrame,
    result_seasons: Sequence[int] = RESULT_SEASONS,
    stop_seasons: Sequence[int] = STOP_SEASONS,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Build the index, driver, last-race and per-round pit stop URLs for every crawled series."""
    crawled_series = championships.filter("intake = 'crawl'").select("series")
    seasons = round_counts.filter(col("season").isin(list(stop_seasons))).join(
        crawled_series, "series", "semi"
    )
    requests = union_all(
        crawled_series.withColumn("season", _explode_ints(result_seasons)).selectExpr(
            "*", "'index' AS kind"
        ),
        crawled_series.withColumn(
            "page_offset", _explode_ints(DRIVER_OFFSETS)
        ).selectExpr("*", "'drivers' AS kind"),
        crawled_series.withColumn("season", _explode_ints(stop_seasons)).selectExpr(
            "*", "'last' AS kind", "0 AS page_offset"
        ),
        explode_range(seasons, "n_rounds", "round").selectExpr(
            "*", "'stops' AS kind", "0 AS page_offset"
        ),
    )
    resource = expr(
        "IF(kind = 'drivers', kind, concat_ws('/', season, coalesce(string(round), 'last'), 'pitstops'))"
    )
    url = when(
        col("kind") == "index", sites.index_url(col("series"), col("season"))
    ).otherwise(sites.api_url(col("series"), resource, col("page_offset")))
    return requests.select(
        url.alias("url"), "kind", "series", "season", "round", "page_offset"
    )


def with_fetch_state(required_urls: DataFrame, log: DataFrame) -> DataFrame:
    """Add each required URL's ``state`` in the combined log: ``ok``, ``failed`` (never succeeded) or ``missing``."""
    url_states = log.groupBy("source", "url").agg(
        expr(f"IF(bool_or({IS_SUCCESSFUL}), 'ok', 'failed') AS state")
    )
    return (
        required_urls.withColumn("source", expr("IF(kind = 'index', 'page', 'api')"))
        .join(url_states, ["source", "url"], "left")
        .selectExpr(*required_urls.columns, "coalesce(state, 'missing') AS state")
    )
