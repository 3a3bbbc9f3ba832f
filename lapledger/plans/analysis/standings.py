"""Championship standings and retirement statistics, computed from typed classification rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    map_keys,
    pmod,
    regexp_extract,
    sequence,
    trim,
    try_divide,
)

from lapledger.domain import RACE_KEY, RACE_CAR_KEY, SEASON_KEY
from lapledger.functions.text import ascii_lower, null_if_empty
from lapledger.operators.groups import Groups, apply_per_group, with_group_aggregates
from lapledger.operators.joins import sort_merge_join, lookup
from lapledger.operators.ordered import Ordering, slice_by_width, sum_before, with_rank
from lapledger.plans.cleaning.results import deduplicate_by_car
from lapledger.workspace import materialize, get_shuffle_partitions

_POINTS_PER_SLICE = 100
_ROUNDS_PER_BLOCK = 100
_SALT_BUCKETS = 32
_SEASON_CAR_KEY = [*SEASON_KEY, "driver_number"]
_BLOCK_KEY = [*SEASON_KEY, "block"]
_BLOCK_CAR_KEY = [*_BLOCK_KEY, "driver_number"]


def _get_race_scores(typed: DataFrame) -> DataFrame:
    return deduplicate_by_car(typed).selectExpr(
        *RACE_CAR_KEY, "place", "coalesce(points, 0) AS points"
    )


def _rank_cars_by_season(typed: DataFrame, seasons: Groups) -> DataFrame:
    car_totals = seasons.reusable(
        _get_race_scores(typed)
        .groupBy(_SEASON_CAR_KEY)
        .agg(
            expr("count(*) AS n_races"),
            expr("CAST(sum(points) AS decimal(18,2)) AS points"),
            expr("count_if(place = 1) AS wins"),
            expr("count_if(place BETWEEN 1 AND 3) AS podiums"),
            expr("min(place) AS best_place"),
        )
    )
    sort_keys = {f"minus_{name}": -col(name) for name in ("points", "wins", "podiums")}
    standings_order = Ordering(
        seasons, list(sort_keys), [slice_by_width("minus_points", _POINTS_PER_SLICE)]
    )
    return with_rank(
        car_totals.withColumns(sort_keys), standings_order, "standing"
    ).drop(*sort_keys)


def compute_final_standings(typed: DataFrame) -> DataFrame:
    """Compute each season's final standings by car number, ranked by points, then wins, then podiums."""
    return apply_per_group(typed, SEASON_KEY, _rank_cars_by_season)


def _compute_opening_totals(car_blocks: DataFrame) -> DataFrame:
    """Return one row per car and block from its ``debut`` on, with the block's ``rounds`` and the car's prior points."""
    blocks = (
        car_blocks.select(*_BLOCK_KEY, explode(map_keys("scored")).alias("round"))
        .groupBy(_BLOCK_KEY)
        .agg(collect_set("round").alias("rounds"))
    )
    cars = car_blocks.groupBy(_SEASON_CAR_KEY).agg(
        expr("min(array_min(map_keys(scored))) AS debut")
    )
    # Salt the join key to spread a season's blocks across tasks. The partition count is explicit because adaptive
    # query execution would size partitions from the small inputs rather than the large join output.
    join_key = [*SEASON_KEY, "salt"]
    num_partitions = get_shuffle_partitions(car_blocks.sparkSession)
    salted_blocks = blocks.withColumn(
        "salt", pmod("block", _SALT_BUCKETS).cast("int")
    ).repartition(num_partitions, *join_key)
    replicated_cars = cars.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    ).repartition(num_partitions, *join_key)
    return (
        sort_merge_join(
            sort_merge_join(replicated_cars, salted_blocks, join_key),
            car_blocks,
            _BLOCK_CAR_KEY,
            "left",
        )
        .filter("array_max(rounds) >= debut")
        .withColumn(
            "opening", sum_before("block_points").over(_SEASON_CAR_KEY, ["block"])
        )
    )


def _compute_round_standings(car_blocks: DataFrame, seasons: Groups) -> DataFrame:
    cumulative_window = Window.partitionBy(_BLOCK_CAR_KEY).orderBy("round")
    cumulative_points = col("opening") + F.sum(expr("coalesce(scored[round], 0)")).over(
        cumulative_window
    )
    totals = seasons.reusable(
        _compute_opening_totals(car_blocks)
        .repartition(*(_BLOCK_CAR_KEY if seasons.hot else _BLOCK_KEY))
        .withColumn("round", explode("rounds"))
        .filter("round >= debut")
        .withColumn("points", cumulative_points.cast("decimal(18,2)"))
        .selectExpr(
            *_BLOCK_CAR_KEY,
            "round",
            "scored[round] IS NOT NULL AS raced",
            "points",
            "-points AS minus_points",
        )
    )
    rounds = seasons.divided_by("block", "round")
    standings_order = Ordering(
        rounds, ["minus_points"], [slice_by_width("minus_points", _POINTS_PER_SLICE)]
    )
    return with_group_aggregates(
        with_rank(totals, standings_order, "standing"), rounds, most=F.max("points")
    ).selectExpr(
        *RACE_CAR_KEY,
        "raced",
        "points",
        "standing",
        "CAST(most - points AS decimal(18,2)) AS behind",
    )


def compute_standings_by_round(
    typed: DataFrame, rounds_per_block: int = _ROUNDS_PER_BLOCK
) -> DataFrame:
    """Compute the standings after each round, including every car that has raced so far in the season.

    Seasons are split into blocks of rounds. Once each car's opening total is computed for each block, the blocks are
    independent, so even a very long season is processed in parallel. Intermediate collected arrays hold at most one
    entry per round of a block.
    """
    car_blocks = materialize(
        _get_race_scores(typed)
        .groupBy(
            *_SEASON_CAR_KEY, slice_by_width("round", rounds_per_block).alias("block")
        )
        .agg(
            expr("map_from_entries(collect_list(struct(round, points))) AS scored"),
            expr("sum(points) AS block_points"),
        )
    )
    return apply_per_group(car_blocks, SEASON_KEY, _compute_round_standings)


def summarize_retirements(typed: DataFrame) -> DataFrame:
    """Aggregate retirements by season and cause: car count, share, and mean fraction of the race completed."""
    race_distances = typed.groupBy(RACE_KEY).agg(F.max("laps").alias("race_laps"))
    retirements = typed.filter("startswith(position, 'Ret') AND finish_kind = 'status'")
    status_without_notes = trim(regexp_extract("finish_status", r"^[^\d\[(:]*", 0))
    causes = materialize(
        lookup(retirements, race_distances, RACE_KEY)
        .groupBy(
            "season",
            coalesce(
                null_if_empty(ascii_lower(status_without_notes)), lit("unknown")
            ).alias("cause"),
        )
        .agg(
            count("*").alias("n_cars"),
            avg(try_divide("laps", "race_laps")).alias("mean_distance"),
        )
    )
    return with_group_aggregates(
        causes, Groups(["season"]), n_retired=F.sum("n_cars")
    ).selectExpr(
        "season", "cause", "n_cars", "n_cars / n_retired AS share", "mean_distance"
    )
