"""Analyzes how pit stops affect race results, using the ``starts`` of the merged feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY, SEASON_KEY
from lapledger.functions.times import to_seconds
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.operators.ordered import order_by_number, with_rank
from lapledger.operators.pairs import count_concordant
from lapledger.operators.quantiles import with_median
from lapledger.plans.cleaning.car_numbers import with_car_numbers
from lapledger.plans.cleaning.stops import DURATION_SLICE_MS
from lapledger.plans.feeds.merge import Feeds, with_first_result
from lapledger.workspace import materialize

_RACE_TIME_SLICE_MS = 10_000


def summarize_outcomes_by_stop_count(starts: DataFrame) -> DataFrame:
    """Aggregate finishing positions and points by season and number of pit stops."""
    return starts.groupBy("season", "n_pitstops").agg(
        expr("count(*) AS n_starts"),
        expr("count(place) AS n_placed"),
        expr("count_if(place = 1) AS n_wins"),
        expr("avg(place) AS mean_place"),
        expr("try_divide(double(sum(points)), count(points)) AS mean_points"),
        expr("avg(grid_place - place) AS mean_gain"),
    )


def _count_concordant_pairs(placed: DataFrame, races: Groups) -> DataFrame:
    return count_concordant(placed, races, "place", "half_ms", DURATION_SLICE_MS)


def compute_stop_time_correlation(starts: DataFrame) -> DataFrame:
    """Compute Kendall's tau between median stop time and place per series and season, using within-race pairs."""
    placed = materialize(
        starts.selectExpr(
            *RACE_KEY, "place", "bigint(median_pit_ms * 2) AS half_ms"
        ).dropna()
    )
    return (
        apply_per_group(placed, RACE_KEY, _count_concordant_pairs)
        .groupBy(SEASON_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_pairs", "n_concordant", "n_discordant")
            )
        )
        .withColumn("tau", expr("(n_concordant - n_discordant) / n_pairs"))
    )


def _with_gross_and_net_ranks(timed: DataFrame, races: Groups) -> DataFrame:
    ranked = with_rank(
        timed, order_by_number(races, "finish_ms", _RACE_TIME_SLICE_MS), "finish_rank"
    )
    return with_rank(
        ranked, order_by_number(races, "net_ms", _RACE_TIME_SLICE_MS), "net_rank"
    )


def rank_net_of_pit_time(starts: DataFrame) -> DataFrame:
    """Rank each race's timed finishers with and without pit time. ``gained`` counts positions gained in the pits."""
    timed = materialize(
        starts.filter("finish_kind IN ('absolute', 'gap')")
        .selectExpr(
            *RACE_DRIVER_KEY,
            "total_pit_ms",
            "finish_ms",
            "finish_ms - total_pit_ms AS net_ms",
        )
        .filter("net_ms IS NOT NULL")
    )
    return apply_per_group(timed, RACE_KEY, _with_gross_and_net_ranks).select(
        *RACE_DRIVER_KEY,
        to_seconds(col("total_pit_ms")).alias("pit_seconds"),
        to_seconds(col("net_ms")).alias("net_seconds"),
        "finish_rank",
        "net_rank",
        expr("net_rank - finish_rank AS gained"),
    )


def _rank_crews_by_season(timed: DataFrame, seasons: Groups) -> DataFrame:
    slice_width = 8 * DURATION_SLICE_MS
    teams = seasons.divided_by("constructor")
    excess_times = (
        with_median(timed, seasons.divided_by("round"), "eighths", slice_width, "field")
        .filter("constructor IS NOT NULL")
        .selectExpr(*teams.key, "n_pitstops", "eighths - field AS excess")
    )
    crew_stats = (
        with_median(excess_times, teams, "excess", slice_width, "usual")
        .groupBy(*teams.key)
        .agg(
            expr("count(*) AS n_starts"),
            expr("sum(n_pitstops) AS n_pitstops"),
            expr("bigint(max(usual)) AS usual"),
        )
    )
    return with_rank(
        seasons.reusable(crew_stats),
        order_by_number(seasons, "usual", slice_width),
        "pit_rank",
    ).selectExpr(
        *teams.key,
        "n_starts",
        "n_pitstops",
        "usual / 8000 AS median_excess",
        "pit_rank",
    )


def rank_pit_crews(starts: DataFrame) -> DataFrame:
    """Rank each season's teams by the median difference between their cars' median stop times and the race median."""
    # Three nested medians yield multiples of 1/8 ms, so working in that unit keeps ties exact.
    timed = starts.filter("median_pit_ms IS NOT NULL").selectExpr(
        *RACE_KEY, "constructor", "n_pitstops", "bigint(median_pit_ms * 8) AS eighths"
    )
    return apply_per_group(materialize(timed), SEASON_KEY, _rank_crews_by_season)


def get_starts_with_pit_laps(feeds: Feeds) -> DataFrame:
    """Return starts that completed a lap, with their sorted pit laps in ``cuts``, excluding each car's final lap."""
    # Collecting distinct laps bounds the array by the race length, regardless of a driver's message count.
    stop_laps = collect_set("lap").alias("stop_laps")
    driver_stop_laps = (
        feeds.stop_messages.filter("driver_id IS NOT NULL")
        .groupBy(RACE_DRIVER_KEY)
        .agg(stop_laps)
    )
    return (
        with_first_result(
            with_car_numbers(driver_stop_laps, feeds.register, feeds.overrides),
            feeds.result_rows,
        )
        .filter("laps >= 1")
        .withColumn(
            "cuts",
            expr("sort_array(filter(stop_laps, lap -> lap >= 1 AND lap < laps))"),
        )
    )


def split_into_stints(starts_with_pit_laps: DataFrame) -> DataFrame:
    """Split each car's race into stints at the pit laps from ``get_starts_with_pit_laps``."""
    return (
        starts_with_pit_laps.selectExpr(
            *RACE_DRIVER_KEY,
            "cuts",
            "posexplode(array_append(cuts, laps)) AS (n_before, last_lap)",
        )
        .withColumn("first_lap", expr("coalesce(get(cuts, n_before - 1), 0) + 1"))
        .selectExpr(
            *RACE_DRIVER_KEY,
            "n_before + 1 AS stint_no",
            "first_lap",
            "last_lap",
            "last_lap - first_lap + 1 AS n_laps",
            "n_before = size(cuts) AS is_final",
        )
    )
