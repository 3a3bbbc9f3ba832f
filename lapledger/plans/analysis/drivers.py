"""Driver performance over time and against teammates, computed from the ``starts`` of the merged feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, struct

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY, SEASON_KEY, SERIES_DRIVER_KEY
from lapledger.operators.graphs import connected_components
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.operators.joins import lookup
from lapledger.operators.ordered import (
    Ordering,
    slice_by_width,
    sum_before,
    with_running_aggregates,
    with_trailing_aggregates,
)
from lapledger.operators.pairs import (
    count_cooccurring_members,
    deduplicate_groups_by_members,
    generate_pairs_per_group,
)
from lapledger.workspace import materialize

FORM_WINDOW_STARTS = 5

_RACE_TEAM_KEY = [*RACE_KEY, "constructor"]
_ROUNDS_PER_SLICE = 20_000


def _career_order(careers: Groups) -> Ordering:
    return Ordering(
        careers,
        ["season", "round"],
        [struct("season", slice_by_width("round", _ROUNDS_PER_SLICE))],
    )


def with_recent_aggregates(
    materialized_starts: DataFrame, window_size: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """For each start, add ``aggregates`` over the driver's previous ``window_size`` starts in the same series."""

    def add_trailing_aggregates(rows: DataFrame, careers: Groups) -> DataFrame:
        return with_trailing_aggregates(
            rows, _career_order(careers), window_size, aggregates
        )

    return apply_per_group(
        materialized_starts, SERIES_DRIVER_KEY, add_trailing_aggregates
    )


def compute_recent_form(
    starts: DataFrame, window_size: int = FORM_WINDOW_STARTS
) -> DataFrame:
    """For each start, summarize the driver's results and stop times over the previous ``window_size`` starts."""
    outcome_exprs = [
        "double(points) AS points",
        "place",
        "median_pit_seconds",
        "startswith(position, 'Ret') AS retired",
    ]
    results = materialize(starts.selectExpr(*RACE_DRIVER_KEY, *outcome_exprs))
    form_aggregates = {
        "n_previous": count("*"),
        "mean_points": avg("points"),
        "mean_place": avg("place"),
        "mean_pit_seconds": avg("median_pit_seconds"),
        "n_retired": count_if("retired"),
    }
    return (
        with_recent_aggregates(results, window_size, form_aggregates)
        .select(*RACE_DRIVER_KEY, *form_aggregates)
        .withColumns(
            {
                count_col: col(count_col).cast("int")
                for count_col in ("n_previous", "n_retired")
            }
        )
    )


def _with_streak_id(results: DataFrame, careers: Groups) -> DataFrame:
    """Add a ``streak`` ID: the number of preceding scoreless starts, which is constant within a streak."""
    return with_running_aggregates(
        results, _career_order(careers), streak=sum_before(expr("IF(points > 0, 0, 1)"))
    )


def find_longest_streaks(starts: DataFrame) -> DataFrame:
    """Return each driver's number of points-scoring streaks and their longest streak, taking the earliest on ties."""
    results = materialize(
        starts.selectExpr(*RACE_DRIVER_KEY, "coalesce(points, 0) AS points")
    )
    streaks = (
        apply_per_group(results, SERIES_DRIVER_KEY, _with_streak_id)
        .filter("points > 0")
        .groupBy(*SERIES_DRIVER_KEY, "streak")
        .agg(
            expr("count(*) AS n_starts"),
            expr("min(struct(season, round)) AS opening"),
            expr("max(struct(season, round)) AS closing"),
            expr("CAST(sum(points) AS decimal(18,2)) AS points"),
        )
    )
    return (
        streaks.groupBy(SERIES_DRIVER_KEY)
        .agg(
            expr("count(*) AS n_streaks"),
            expr("max(struct(n_starts, -streak, opening, closing, points)) AS best"),
        )
        .selectExpr(
            *SERIES_DRIVER_KEY,
            "n_streaks",
            "best.n_starts",
            "best.opening.season AS first_season",
            "best.opening.round AS first_round",
            "best.closing.season AS last_season",
            "best.closing.round AS last_round",
            "best.points",
        )
    )


def compare_teammates(starts: DataFrame) -> DataFrame:
    """Count how often each driver finished ahead and had faster stops, per season, team and teammate pair."""
    team_entries = materialize(
        starts.filter("constructor IS NOT NULL").select(
            *_RACE_TEAM_KEY, "driver_id", "row_idx", "median_pit_ms"
        )
    )
    return (
        generate_pairs_per_group(team_entries, _RACE_TEAM_KEY, "driver_id")
        .groupBy(
            *SEASON_KEY,
            "constructor",
            expr("a.driver_id AS driver_a"),
            expr("b.driver_id AS driver_b"),
        )
        .agg(
            expr("count(*) AS n_races"),
            expr("count_if(a.row_idx < b.row_idx) AS a_ahead"),
            expr("count_if(b.row_idx < a.row_idx) AS b_ahead"),
            expr("count_if(a.median_pit_ms < b.median_pit_ms) AS a_quicker"),
            expr("count_if(b.median_pit_ms < a.median_pit_ms) AS b_quicker"),
        )
    )


def find_teammate_components(starts: DataFrame) -> DataFrame:
    """Return each driver's connected component in the teammate graph, its size, and their direct teammate count."""
    entries = materialize(starts.select(*_RACE_TEAM_KEY, "driver_id"))
    # Deduplicate team lineups, since a repeated lineup adds no new teammates.
    lineups = materialize(
        deduplicate_groups_by_members(
            entries.filter("constructor IS NOT NULL"), _RACE_TEAM_KEY, "driver_id"
        )
    )
    # Linking a team's drivers to one hub driver yields the same components as linking every pair.
    hubs = lineups.groupBy(_RACE_TEAM_KEY).agg(F.min("driver_id").alias("target"))
    components = connected_components(
        lookup(lineups, hubs, _RACE_TEAM_KEY).selectExpr(
            "driver_id AS source", "target"
        )
    )
    return (
        entries.select("driver_id")
        .distinct()
        .join(components.withColumnRenamed("node", "driver_id"), "driver_id", "left")
        .join(
            count_cooccurring_members(lineups, _RACE_TEAM_KEY, "driver_id"),
            "driver_id",
            "left",
        )
        .selectExpr(
            "driver_id",
            "coalesce(component, driver_id) AS component",
            "coalesce(n_members, 1) AS n_members",
            "coalesce(n_companions, 0) AS n_teammates",
        )
    )
