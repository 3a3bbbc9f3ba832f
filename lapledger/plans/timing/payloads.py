"""Parses, validates and flattens timing API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lapledger.domain import RACE_KEY, RACE_SCHEMA, SEASON_KEY, SERIES_DRIVER_KEY
from lapledger.functions.json_text import parse_object
from lapledger.functions.numbers import whole_number
from lapledger.functions.sharing import with_non_inlined_column
from lapledger.functions.urls import DEFAULT_SITES, Sites
from lapledger.operators.picks import latest_per_key
from lapledger.plans.fetches.log import get_current_or_last_failed_fetches
from lapledger.sources.tables import declared_columns

REQUEST_KINDS = ("drivers", "last", "stops")

# The subset of the API's JSON schema that the pipeline uses. All leaf fields are strings.
STOP_SCHEMA = "struct<driverId: string, lap: string, stop: string, time: string, duration: string>"
BODY_SCHEMA = f"""MRData struct<
    total: string,
    DriverTable: struct<Drivers: array<struct<driverId: string, permanentNumber: string>>>,
    RaceTable: struct<round: string, Races: array<struct<PitStops: array<{STOP_SCHEMA}>>>>
>"""

STOP_PAGE_SCHEMA = f"url string, fetched_at timestamp, response_id bigint, {RACE_SCHEMA}, page_offset int, stops array<{STOP_SCHEMA}>"
REJECTS_SCHEMA = (
    "url string, kind string, series string, season int, round int, reason string, response_id bigint, status int, "
    "body string"
)

_REJECT_REASON_EXPR = """CASE
    WHEN NOT is_current THEN 'bad_status'
    WHEN payload IS NULL THEN 'malformed'
    WHEN kind = 'drivers' THEN IF(drivers IS NULL, 'missing_key', NULL)
    WHEN kind = 'last' THEN CASE WHEN n_rounds IS NULL THEN 'missing_key' WHEN n_rounds = 0 THEN 'empty' END
    WHEN size(payload.MRData.RaceTable.Races) = 0 OR size(stops) = 0 THEN 'empty'
    WHEN stops IS NULL THEN 'missing_key'
END"""


def filter_responses_by_kind(
    responses: DataFrame,
    kinds: Sequence[str] = REQUEST_KINDS,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Filter responses to the given request kinds, adding the kind, race key and page offset parsed from the URL."""
    return responses.withColumns(sites.api_keys(col("url"))).filter(
        col("kind").isin(list(kinds))
    )


def with_payload(responses: DataFrame) -> DataFrame:
    """Parse ``body`` for the rows from ``filter_responses_by_kind`` that are flagged ``is_current``.

    Adds ``drivers``, ``n_rounds``, ``stops`` (from the first race in the body) and ``declared`` (the total across all
    pages), each null if absent from the body. ``reason`` holds the reject reason, or null for a valid response.
    """
    payload = parse_object(expr("IF(is_current, body, NULL)"), BODY_SCHEMA)
    return (
        with_non_inlined_column(responses, "payload", payload)
        .withColumns(
            {
                "drivers": col("payload.MRData.DriverTable.Drivers"),
                "n_rounds": whole_number(col("payload.MRData.RaceTable.round")),
                "stops": expr("get(payload.MRData.RaceTable.Races, 0).PitStops"),
                "declared": whole_number(col("payload.MRData.total")),
            }
        )
        .withColumn("reason", expr(_REJECT_REASON_EXPR))
        .drop("payload")
    )


def get_current_payloads(
    responses: DataFrame,
    kinds: Sequence[str] = REQUEST_KINDS,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Return the current payload per stored URL of the given kinds, with no fallback to an older one if invalid."""
    return with_payload(
        get_current_or_last_failed_fetches(
            filter_responses_by_kind(responses, kinds, sites), "response_id"
        )
    )


def rejects(payloads: DataFrame) -> DataFrame:
    """Return the URLs without a valid payload, with the reject ``reason`` and response body."""
    return payloads.filter("reason IS NOT NULL").transform(
        declared_columns, REJECTS_SCHEMA
    )


def extract_latest_listings(payloads: DataFrame) -> DataFrame:
    """Return the raw ``permanent_number`` per series and driver, keeping the last listing even if it has no number."""
    listings = (
        payloads.filter("kind = 'drivers'")
        .selectExpr("series", "page_offset", "posexplode(drivers) AS (place, driver)")
        .selectExpr(
            "*",
            "driver.driverId AS driver_id",
            "driver.permanentNumber AS permanent_number",
        )
        .filter("driver_id IS NOT NULL")
    )
    return latest_per_key(listings, SERIES_DRIVER_KEY, ["page_offset", "place"]).select(
        *SERIES_DRIVER_KEY, "permanent_number"
    )


def extract_driver_numbers(payloads: DataFrame) -> DataFrame:
    """Return the car number per series and driver, taken from the last listing across all pages."""
    driver_number = whole_number(col("permanent_number"))
    return extract_latest_listings(payloads).select(
        *SERIES_DRIVER_KEY, driver_number.alias("driver_number")
    )


def extract_round_counts(payloads: DataFrame) -> DataFrame:
    """Return ``n_rounds`` for each season with a last-race request. It is null if missing from the response."""
    return payloads.filter("kind = 'last'").select(*SEASON_KEY, "n_rounds")


def stop_pages(payloads: DataFrame) -> DataFrame:
    """Return all pit stop pages, including invalid ones."""
    return payloads.filter("kind = 'stops'")


def flatten_stops(pages: DataFrame) -> DataFrame:
    """Explode ``stops`` into one row per pit stop. ``stop_idx`` is the page offset plus the position in the page."""
    return pages.selectExpr(
        *RACE_KEY, "page_offset", "response_id", "posexplode(stops) AS (place, stop)"
    ).select(
        *RACE_KEY,
        "page_offset",
        expr("page_offset + place AS stop_idx"),
        col("stop.driverId").alias("driver_id"),
        whole_number(col("stop.lap")).alias("lap"),
        whole_number(col("stop.stop")).alias("stop_no"),
        col("stop.time").alias("time_of_day"),
        "stop.duration",
        "response_id",
    )
