"""Iterative driver ratings across all series.

Both ratings alternate between per-race and per-driver steps. A state table with one row per driver is updated and
materialized to shared storage on each iteration. The entries stay cached in fixed partitions, in *blocks* of whole races
that are adjacent by series and season. Each iteration replicates a driver's row to the blocks they raced in and
aggregates one partial sum from each. Only entries of hot races, which span blocks, are shuffled on every iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY
from lapledger.operators.groups import (
    Groups,
    apply_per_group,
    split_by_size,
    with_group_aggregates,
)
from lapledger.operators.joins import union_all
from lapledger.operators.ordered import order_by_number, with_cumulative_sums
from lapledger.plans.cleaning.stops import IS_NORMAL_STOP, get_distinct_stops
from lapledger.workspace import materialize, session_settings, estimate_task_count

_POSITIONS_PER_SLICE = 20_000
# Blocks are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_BLOCKS_PER_TASK = 4
_BLOCK_DRIVER_KEY = ["block", "driver_id"]
# Allows a join on block and driver without reshuffling rows that are partitioned by block alone.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}

_RaceStep = Callable[[DataFrame, Groups], DataFrame]


class _Blocks:
    """Materialized race-driver ``entries``, range-partitioned into blocks of roughly equal size."""

    def __init__(self, entries: DataFrame) -> None:
        self._spark = entries.sparkSession
        self._n_tasks = (
            estimate_task_count(self._spark, entries.count())
            or self._spark.sparkContext.defaultParallelism
        )
        self._parts = [
            self._cut(rows, races) for rows, races in split_by_size(entries, RACE_KEY)
        ]

    def _cut(self, rows: DataFrame, races: Groups) -> tuple[DataFrame, Groups]:
        partitioned = rows.repartitionByRange(
            self._n_tasks * _BLOCKS_PER_TASK,
            *(RACE_DRIVER_KEY if races.hot else RACE_KEY),
        )
        blocks = materialize(partitioned.withColumn("block", spark_partition_id()))
        return blocks, races if races.hot else races.divided_by("block")

    def _laid_out(self, rows: DataFrame, races: Groups) -> DataFrame:
        return rows.repartition(
            self._n_tasks, *(_BLOCK_DRIVER_KEY if races.hot else ["block"])
        )

    def _sums(
        self,
        parts: list[tuple[DataFrame, Groups]],
        group_cols: Sequence[str],
        values: dict[str, str],
    ) -> DataFrame:
        sum_exprs = [expr(f"sum({value}) AS {name}") for name, value in values.items()]
        subtotals = union_all(
            *(
                races.reusable(rows.groupBy("block", *group_cols).agg(*sum_exprs))
                for rows, races in parts
            )
        )
        total_exprs = (F.sum(name).alias(name) for name in values)
        with session_settings(self._spark, _COPARTITIONED_JOIN_SETTINGS):
            return materialize(
                subtotals.groupBy(*group_cols).agg(
                    collect_set("block").alias("blocks"), *total_exprs
                )
            )

    def drivers(self, race_step: _RaceStep, **values: str) -> DataFrame:
        """Apply ``race_step`` and return a materialized table of each driver's ``blocks`` and sums of ``values``."""
        transformed_parts = [
            (race_step(self._laid_out(rows, races), races), races)
            for rows, races in self._parts
        ]
        return self._sums(transformed_parts, ["driver_id"], values)

    @contextmanager
    def cached(self) -> Iterator[Callable[..., DataFrame]]:
        """Cache the blocks and yield a function that runs one iteration.

        The function works like ``drivers``, but first joins ``driver_state`` to the entries and keeps ``group_cols`` in
        the result.
        """

        def run_iteration(
            driver_state: DataFrame,
            group_cols: Sequence[str],
            race_step: _RaceStep,
            **values: str,
        ) -> DataFrame:
            replicated_state = (
                driver_state.withColumn("block", explode("blocks"))
                .drop("blocks")
                .hint("merge")
            )
            transformed_parts = [
                (
                    race_step(rows.join(replicated_state, _BLOCK_DRIVER_KEY), races),
                    races,
                )
                for rows, races in cached_parts
            ]
            return self._sums(transformed_parts, group_cols, values)

        cached_parts = [
            (
                self._laid_out(rows, races)
                .sortWithinPartitions(_BLOCK_DRIVER_KEY)
                .persist(),
                races,
            )
            for rows, races in self._parts
        ]
        try:
            for rows, _ in cached_parts:
                rows.count()
            yield run_iteration
        finally:
            for rows, _ in cached_parts:
                rows.unpersist()


def _with_wins_and_losses(entries: DataFrame, races: Groups) -> DataFrame:
    entries_with_wins = with_cumulative_sums(
        entries, order_by_number(races, "merit", _POSITIONS_PER_SLICE), won=lit(1)
    )
    return with_cumulative_sums(
        entries_with_wins,
        order_by_number(races, "place", _POSITIONS_PER_SLICE),
        lost=lit(1),
    )


def _with_gains(entries: DataFrame, races: Groups) -> DataFrame:
    """Add ``gain`` to each start: the sum of the PageRank contributions of the drivers who finished behind it."""
    contributions = entries.withColumn("stake", expr("try_divide(score, n_defeats)"))
    return with_cumulative_sums(
        contributions,
        order_by_number(races, "merit", _POSITIONS_PER_SLICE),
        gain="stake",
    )


def rank_by_wins(
    starts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank with one edge per race from each driver to every driver who beat them.

    The edges are never materialized. Each start's incoming score is a cumulative sum over the lower-placed finishers.
    """
    classified_starts = materialize(
        starts.filter("place IS NOT NULL").selectExpr(
            *RACE_DRIVER_KEY, "place", "-place AS merit"
        )
    )
    blocks = _Blocks(classified_starts)
    win_loss_counts = blocks.drivers(
        _with_wins_and_losses, n_beaten="won", n_defeats="lost"
    )
    n_drivers = win_loss_counts.count()
    uniform_score = 1 / max(n_drivers, 1)
    scores = win_loss_counts.withColumn("score", lit(uniform_score))
    with blocks.cached() as run_iteration:
        for _ in range(iterations if n_drivers else 0):
            contributions = run_iteration(
                scores,
                ["driver_id", "n_beaten", "n_defeats"],
                _with_gains,
                received="gain",
            )
            [(total_contribution,)] = contributions.select(F.sum("received")).collect()
            # Scores sum to 1, so uniformly redistribute the mass lost to damping and dangling nodes (unbeaten drivers).
            scores = contributions.withColumn(
                "score",
                damping * col("received")
                + (1 - damping * total_contribution) * uniform_score,
            )
    return scores.select("driver_id", "n_beaten", "score")


def _with_race_baselines(entries: DataFrame, races: Groups) -> DataFrame:
    """Add each race's baseline as ``level``: the mean stop duration after normalizing by each driver's factor."""
    totals = with_group_aggregates(
        entries, races, evened_ms=expr("sum(total_ms / factor)"), n_in_race=F.sum("n")
    )
    return totals.withColumn("level", expr("evened_ms / n_in_race"))


def _aggregate_stop_totals(messages: DataFrame, races: Groups) -> DataFrame:
    return (
        get_distinct_stops(messages)
        .filter(f"driver_id IS NOT NULL AND {IS_NORMAL_STOP}")
        .groupBy(*races.key, "driver_id")
        .agg(expr("count(*) AS n"), expr("sum(duration_ms) AS total_ms"))
    )


def pit_factors(messages: DataFrame, iterations: int = 10) -> DataFrame:
    """Alternately fit race baselines and each driver's stop time relative to the field. A factor below 1 is faster."""
    blocks = _Blocks(
        materialize(apply_per_group(messages, RACE_KEY, _aggregate_stop_totals))
    )
    factors = blocks.drivers(lambda rows, _: rows, n_stops="n").withColumn(
        "factor", lit(1.0)
    )
    with blocks.cached() as run_iteration:
        for _ in range(iterations):
            ratio_sums = run_iteration(
                factors,
                ["driver_id", "n_stops"],
                _with_race_baselines,
                ratios="total_ms / level",
            )
            factors = ratio_sums.withColumn("factor", expr("ratios / n_stops"))
    return factors.select("driver_id", "n_stops", "factor")
