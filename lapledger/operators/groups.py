"""Skew-aware processing of grouped rows.

The cheapest way to process a group is to send it to a single task and use window functions, since a chain of such
steps needs only one shuffle. This fails for hot groups, which hold a large fraction of the rows and must be split at
the cost of extra shuffles. ``apply_per_group`` counts the rows per key first and chooses a strategy for each group.
Operators that accept ``Groups`` return the same result with either strategy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import broadcast, expr

from lapledger.operators.joins import lookup, union_all
from lapledger.workspace import materialize, estimate_task_count, tasks_sized_for

MAX_GROUP_ROWS_SETTING = "spark.lapledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 20_000
# Above this many hot groups, all groups are treated as hot instead of being listed individually.
MAX_LISTED_GROUPS = 10_000


@dataclass(frozen=True)
class Groups:
    """A grouping by non-null ``key`` columns. Groups are assumed to be ``hot`` unless known to be small.

    ``few`` is true if the groups were counted and there are at most ``MAX_LISTED_GROUPS`` of them. ``n_rows`` is their
    total row count, if known.
    """

    key: Sequence[str]
    hot: bool = True
    few: bool = False
    n_rows: int = 0

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by the group key, for groups that are not hot."""
        return Window.partitionBy(*self.key)

    def divided_by(self, *columns: str) -> "Groups":
        """Return a finer grouping with ``columns`` appended to the key."""
        return Groups([*self.key, *columns], self.hot)

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive ``rows`` if the groups are hot, since splitting them reads the input more than once."""
        return materialize(rows) if self.hot else rows

    def attach(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        """Join ``rows`` to ``summaries`` (one row per group), broadcasting for ``few`` groups to avoid a shuffle."""
        return lookup(rows, broadcast(summaries) if self.few else summaries, self.key)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered hot."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def split_by_size(
    rows: DataFrame, key: Sequence[str]
) -> list[tuple[DataFrame, Groups]]:
    """Split ``rows`` into small groups and, if there are any, hot groups.

    A group is hot if its row count exceeds ``MAX_GROUP_ROWS_SETTING``. Triggers a Spark job over the key columns.
    """
    max_rows = get_max_group_rows(rows.sparkSession)
    key_hash = f"xxhash64({', '.join(key)})"
    group_sizes = rows.groupBy(expr(f"{key_hash} AS key_hash")).count()
    # Aggregate all small groups into a single row with a null hash.
    totals = group_sizes.groupBy(
        expr(f"IF(count > {max_rows}, key_hash, NULL) AS hot_hash")
    ).sum("count")
    row_counts = dict(totals.orderBy("hot_hash").take(MAX_LISTED_GROUPS + 2))
    small = Groups(key, hot=False, n_rows=row_counts.pop(None, 0))
    hot_hashes = list(map(str, row_counts))

    if not hot_hashes:
        return [(rows, small)]
    if len(hot_hashes) > MAX_LISTED_GROUPS:
        return [(rows, Groups(key, n_rows=rows.count()))]
    is_hot = expr(f"{key_hash} IN ({', '.join(hot_hashes)})")
    return [
        (rows.filter(~is_hot), small),
        (rows.filter(is_hot), Groups(key, few=True, n_rows=sum(row_counts.values()))),
    ]


def _repartition_small_groups(rows: DataFrame, groups: Groups) -> DataFrame:
    """Repartition small groups by key, scaling the partition count with the row count to bound task size."""
    n_tasks = estimate_task_count(rows.sparkSession, groups.n_rows)
    return (
        rows.repartition(n_tasks, *groups.key)
        if n_tasks
        else rows.repartition(*groups.key)
    )


def _run_in_bounded_tasks(
    rows: DataFrame, groups: Groups, func: Callable[[DataFrame, Groups], DataFrame]
) -> DataFrame:
    """Apply ``func`` using tasks of bounded size.

    ``func`` splits hot groups with its own shuffles, which Spark only sizes at execution time. If they have too many
    rows for the session's default task count, the result is therefore materialized eagerly.
    """
    if not groups.hot:
        return func(_repartition_small_groups(rows, groups), groups)
    if not estimate_task_count(rows.sparkSession, groups.n_rows):
        return func(rows, groups)
    with tasks_sized_for(rows.sparkSession, groups.n_rows):
        return materialize(func(rows, groups))


def apply_per_group(
    rows: DataFrame, key: Sequence[str], func: Callable[[DataFrame, Groups], DataFrame]
) -> DataFrame:
    """Apply ``func`` to small and hot groups separately and union the results. It must treat groups independently."""
    return union_all(
        *(
            _run_in_bounded_tasks(subset, groups, func)
            for subset, groups in split_by_size(rows, key)
        )
    )


def with_group_aggregates(
    rows: DataFrame, groups: Groups, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates as columns on every row."""
    if not groups.hot:
        return rows.withColumns(
            {
                name: aggregate.over(groups.window)
                for name, aggregate in aggregates.items()
            }
        )
    totals = rows.groupBy(*groups.key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return groups.attach(rows, totals)
