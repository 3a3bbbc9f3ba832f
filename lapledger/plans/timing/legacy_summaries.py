"""Reconciles stop summaries with the legacy tooling's results, to reproduce and explain previously published figures.

The legacy tooling requested only one stop page per race and a fixed number of driver pages. It also dropped an entire
race if any of its drivers was listed without a car number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY, SERIES_DRIVER_KEY, STOP_SEASONS
from lapledger.functions.urls import DEFAULT_SITES, DRIVER_OFFSETS, Sites
from lapledger.operators.groups import Groups, with_group_aggregates
from lapledger.operators.joins import sort_merge_join, lookup
from lapledger.plans.timing import payloads
from lapledger.plans.timing.stage import (
    filter_by_seasons,
    materialize_payloads,
    summarize_declared_rounds,
)

_DIFFERENCE_REASON_EXPR = """CASE WHEN is_abandoned THEN 'race_abandoned'
                      WHEN NOT (legacy_n_pitstops <=> n_pitstops) THEN 'later_stop_pages'
                      WHEN NOT (legacy_driver_number <=> driver_number) THEN 'later_driver_pages' END"""
_COMPARED_COLUMNS = ["n_pitstops", "median_pit_seconds", "driver_number"]


def _compute_legacy_summaries(parsed_responses: DataFrame) -> DataFrame:
    offset = col("page_offset")
    legacy_pages = parsed_responses.filter(
        (offset == 0) | (col("kind") == "drivers") & offset.isin(list(DRIVER_OFFSETS))
    )
    drivers = payloads.extract_driver_numbers(legacy_pages).withColumn(
        "lacks_number", isnull("driver_number")
    )
    summaries = lookup(
        summarize_declared_rounds(legacy_pages), drivers, SERIES_DRIVER_KEY
    )
    # Each race is limited to one page here, so it fits in a single task.
    with_missing_counts = with_group_aggregates(
        summaries, Groups(RACE_KEY, hot=False), n_lacking=count_if("lacks_number")
    )
    legacy_exprs = (
        f"IF(n_lacking = 0, {name}, NULL) AS legacy_{name}"
        for name in _COMPARED_COLUMNS
    )
    return with_missing_counts.selectExpr(
        *RACE_DRIVER_KEY, *legacy_exprs, "n_lacking > 0 AS is_abandoned"
    )


def compare_with_legacy(
    responses: DataFrame,
    seasons: Sequence[int] = STOP_SEASONS,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Return every stop summary with its ``legacy_`` columns, which are null if the legacy tooling dropped the row.

    ``difference`` holds the first applicable mismatch reason, or null if the values match.
    """
    parsed_responses = materialize_payloads(
        filter_by_seasons(responses, seasons, sites), payloads.REQUEST_KINDS, sites
    )
    full_summaries = lookup(
        summarize_declared_rounds(parsed_responses),
        payloads.extract_driver_numbers(parsed_responses),
        SERIES_DRIVER_KEY,
    )
    comparison = sort_merge_join(
        full_summaries,
        _compute_legacy_summaries(parsed_responses),
        RACE_DRIVER_KEY,
        "left",
    )
    return comparison.withColumn("difference", expr(_DIFFERENCE_REASON_EXPR)).drop(
        "is_abandoned"
    )
