"""Reconciles every pit stop and result record in a full run, to detect data loss between stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
)

from lapledger.domain import (
    RACE_KEY,
    RACE_CAR_KEY,
    RACE_DRIVER_KEY,
    SEASON_KEY,
    SERIES_DRIVER_KEY,
    STOP_SEASONS,
)
from lapledger.operators.groups import Groups, apply_per_group, with_group_aggregates
from lapledger.operators.joins import lookup, union_all
from lapledger.plans.cleaning.car_numbers import apply_overrides
from lapledger.plans.cleaning.results import with_typed_cells
from lapledger.plans.crawl.links import CrawlResult
from lapledger.plans.crawl.tables import extract_result_records
from lapledger.plans.timing import payloads
from lapledger.plans.timing.stage import UNDECLARED_REASON_EXPR
from lapledger.workspace import materialize

_MERGE_OUTCOME_EXPR = """CASE WHEN dropped IS NOT NULL THEN dropped
                            WHEN race_first = race_last THEN 'unpaired_race'
                            WHEN driver_number IS NULL THEN 'no_number'
                            WHEN car_first = car_last THEN 'no_partner'
                            ELSE 'merged' END"""


def _get_stop_items(
    parsed_responses: DataFrame, overrides: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    stops = payloads.flatten_stops(payloads.stop_pages(parsed_responses))
    stop_counts = stops.groupBy(RACE_DRIVER_KEY).agg(count("*").alias("n_items"))
    with_driver_numbers = apply_overrides(
        lookup(
            stop_counts,
            payloads.extract_driver_numbers(parsed_responses),
            SERIES_DRIVER_KEY,
        ),
        overrides,
    )
    drop_reason = (
        when(~col("season").isin(list(seasons)), "other_season")
        .when(expr(UNDECLARED_REASON_EXPR).isNotNull(), "undeclared_round")
        .when(isnull("driver_id"), "no_driver")
    )
    with_round_counts = lookup(
        with_driver_numbers, payloads.extract_round_counts(parsed_responses), SEASON_KEY
    )
    return with_round_counts.withColumns({"side": lit("stops"), "dropped": drop_reason})


def _get_result_items(crawl_result: CrawlResult) -> DataFrame:
    return with_typed_cells(extract_result_records(crawl_result.race_pages)).selectExpr(
        *RACE_CAR_KEY,
        "'results' AS side",
        "IF(chosen, NULL, 'superseded_page') AS dropped",
        "1L AS n_items"
    )


def _with_outcome(cars: DataFrame, races: Groups) -> DataFrame:
    """Add ``outcome``. A race or car is on both join sides if its undropped rows' min and max ``side`` differ."""
    join_side = expr("IF(dropped IS NULL, side, NULL)")
    with_race_sides = with_group_aggregates(
        cars, races, race_first=F.min(join_side), race_last=F.max(join_side)
    )
    with_car_key = with_race_sides.withColumn("car", coalesce("driver_number", lit(-1)))
    with_car_sides = with_group_aggregates(
        with_car_key,
        races.divided_by("car"),
        car_first=F.min(join_side),
        car_last=F.max(join_side),
    )
    return with_car_sides.withColumn("outcome", expr(_MERGE_OUTCOME_EXPR))


def compute_control_totals(
    crawl_result: CrawlResult,
    parsed_responses: DataFrame,
    overrides: DataFrame,
    stop_seasons: Sequence[int] = STOP_SEASONS,
) -> DataFrame:
    """Count items and distinct races per series, season, ``side`` and ``outcome``.

    Items are the stops in ``parsed_responses`` and the crawled result records. Each is counted once, either under the
    first step that drops it or as ``merged``, even when a duplicate car number causes join fan-out.
    """
    items = union_all(
        _get_stop_items(parsed_responses, overrides, stop_seasons),
        _get_result_items(crawl_result),
    )
    cars = materialize(
        items.groupBy(*RACE_CAR_KEY, "side", "dropped").agg(
            F.sum("n_items").alias("n_items")
        )
    )
    return (
        apply_per_group(cars, RACE_KEY, _with_outcome)
        .groupBy(*SEASON_KEY, "side", "outcome")
        .agg(
            F.sum("n_items").alias("n_items"), count_distinct("round").alias("n_races")
        )
    )
