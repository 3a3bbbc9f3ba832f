"""Completeness checks that compare the counts declared by the timing API with the stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lapledger.domain import RACE_KEY, SEASON_KEY
from lapledger.functions.urls import DEFAULT_SITES, PAGE_SIZE, Sites
from lapledger.operators.joins import lookup
from lapledger.plans.fetches.log import IS_SUCCESSFUL
from lapledger.plans.timing import payloads


def check_round_completeness(
    responses: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Count the stored rounds inside and outside 1 to ``n_rounds`` for each season with a last-race request."""
    round_counts = payloads.extract_round_counts(
        payloads.get_current_payloads(responses, ["last"], sites)
    )
    stored_races = (
        payloads.filter_responses_by_kind(
            responses.filter(IS_SUCCESSFUL), ["stops"], sites
        )
        .select(RACE_KEY)
        .distinct()
    )
    stored_counts = (
        lookup(stored_races, round_counts, SEASON_KEY, "inner")
        .groupBy(SEASON_KEY)
        .agg(
            expr("count_if(round BETWEEN 1 AND n_rounds) AS n_stored"),
            count("*").alias("n_races"),
        )
    )
    return round_counts.join(stored_counts, SEASON_KEY, "left").selectExpr(
        *SEASON_KEY,
        "n_rounds",
        "coalesce(n_stored, 0) AS n_stored",
        "coalesce(n_races - n_stored, 0) AS n_beyond",
    )


def check_page_completeness(pages: DataFrame) -> DataFrame:
    """Return the stored and declared stop counts and the missing page offsets for each race with a valid stop page."""
    expected_offsets = (
        f"IF(declared > 0, sequence(0, declared - 1, {PAGE_SIZE}), array())"
    )
    return (
        pages.filter("reason IS NULL")
        .selectExpr(*RACE_KEY, "page_offset", "declared", "size(stops) AS n_on_page")
        .groupBy(RACE_KEY)
        .agg(
            count("*").alias("n_pages"),
            F.sum("n_on_page").alias("n_stops"),
            F.max("declared").alias("declared"),
            # Offsets have at most nine digits, which bounds the size of both this set and the missing offsets array.
            expr(
                f"collect_set(IF(page_offset % {PAGE_SIZE} = 0, page_offset, NULL)) AS offsets"
            ),
        )
        .selectExpr(
            *RACE_KEY,
            "n_pages",
            "n_stops",
            "declared",
            f"array_except({expected_offsets}, offsets) AS missing_offsets",
        )
        .withColumn(
            "complete", expr("declared <=> n_stops AND size(missing_offsets) = 0")
        )
    )
