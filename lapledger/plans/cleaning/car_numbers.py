"""Resolves driver car numbers from each series' register and manually maintained override rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from lapledger.domain import SEASON_KEY, SERIES_DRIVER_KEY
from lapledger.functions.numbers import whole_number
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.operators.joins import as_of_lookup, lookup, union_all
from lapledger.operators.ordered import (
    Ordering,
    slice_by_hour,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from lapledger.operators.picks import latest_per_key

LISTING_ORDER = ["listed_at", "entry_id"]
LISTING_SCHEMA = (
    "series string, driver_id string, driver_number int, given_name string, family_name string, entry_id bigint, "
    "listed_at timestamp"
)

_MIN_SEASON_SENTINEL = -(2**32)


def get_driver_listings(entries: DataFrame) -> DataFrame:
    """Return register entries with a non-null ``driver_id``, projected to ``LISTING_SCHEMA``."""
    return entries.filter("driver_id IS NOT NULL").select(
        *SERIES_DRIVER_KEY,
        whole_number(col("permanent_number")).alias("driver_number"),
        "given_name",
        "family_name",
        "entry_id",
        "listed_at",
    )


def get_latest_listings(entries: DataFrame) -> DataFrame:
    """Return the latest listing per series and driver. Null fields, including the number, are not forward-filled."""
    return latest_per_key(
        get_driver_listings(entries), SERIES_DRIVER_KEY, LISTING_ORDER
    )


def _deduplicate_overrides(overrides: DataFrame) -> DataFrame:
    """Keep the latest override rule per series, driver and ``from_season``."""
    override_key = [*SERIES_DRIVER_KEY, "from_season"]
    return latest_per_key(overrides, override_key, ["rule_id"]).select(
        *override_key, "rule_id", "driver_number"
    )


def apply_overrides(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Override ``driver_number`` with the rule in effect for each row's season.

    A rule applies from its ``from_season`` until a later rule for the same driver supersedes it.
    """
    rules = (
        _deduplicate_overrides(overrides)
        .drop("rule_id")
        .withColumnRenamed("driver_number", "rule_number")
    )
    joined = as_of_lookup(
        rows, rules, SERIES_DRIVER_KEY, at="season", since="from_season"
    )
    return joined.withColumn(
        "driver_number", coalesce("rule_number", "driver_number")
    ).drop("rule_number")


def with_car_numbers(
    rows: DataFrame, register: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Add ``driver_number`` by series, season and driver, plus ``rule_id`` where an override applies.

    The listed number is treated as a rule that predates every season, so ``rows`` is joined only once.
    """
    default_rules = register.select(
        *SERIES_DRIVER_KEY,
        "driver_number",
        lit(_MIN_SEASON_SENTINEL).alias("from_season"),
    )
    return as_of_lookup(
        rows,
        union_all(default_rules, _deduplicate_overrides(overrides)),
        SERIES_DRIVER_KEY,
        at="season",
        since="from_season",
    )


def resolve_numbers_by_season(
    stop_messages: DataFrame, register: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return the ``listed_number``, applicable override and resolved number per season and driver with a pit stop."""
    drivers = (
        stop_messages.filter("driver_id IS NOT NULL")
        .select(*SEASON_KEY, "driver_id")
        .distinct()
    )
    with_listings = lookup(
        drivers,
        register.selectExpr(*SERIES_DRIVER_KEY, "driver_number AS listed_number"),
        SERIES_DRIVER_KEY,
    )
    with_overrides = as_of_lookup(
        with_listings,
        _deduplicate_overrides(overrides),
        SERIES_DRIVER_KEY,
        at="season",
        since="from_season",
    )
    return with_overrides.withColumn(
        "driver_number", coalesce("driver_number", "listed_number")
    )


def _build_validity_periods(rows: DataFrame, drivers: Groups) -> DataFrame:
    ordering = Ordering(drivers, ["listed_at"], [slice_by_hour("listed_at")])
    columns = [*SERIES_DRIVER_KEY, "listed_at", "driver_number"]
    deduplicated = latest_per_key(
        rows, [*SERIES_DRIVER_KEY, "listed_at"], ["entry_id"]
    ).select(columns)
    changes = drivers.reusable(
        with_running_aggregates(
            deduplicated,
            ordering,
            previous=max_before(struct("listed_at", "driver_number")),
        )
        .filter("previous IS NULL OR NOT (previous.driver_number <=> driver_number)")
        .select(columns)
    )
    return with_running_aggregates(
        changes, ordering, n_before=sum_before(lit(1)), valid_to=min_after("listed_at")
    ).selectExpr(
        *SERIES_DRIVER_KEY,
        "int(n_before + 1) AS version",
        "driver_number",
        "listed_at AS valid_from",
        "valid_to",
    )


def build_number_history(entries: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each driver's listed number. ``valid_to`` is exclusive."""
    return apply_per_group(
        get_driver_listings(entries), SERIES_DRIVER_KEY, _build_validity_periods
    )
