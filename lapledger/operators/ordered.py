"""Running aggregates and ranks over ordered groups of any size.

A standard window processes a whole group in one task. Hot groups are instead range-partitioned into slices. Each slice
is scanned independently and combined with the aggregate of the preceding slices, computed from one row per slice.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    rank,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from lapledger.operators.groups import Groups
from lapledger.operators.joins import lookup


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order on the ``by`` columns within each of ``groups``.

    ``slices`` define where a hot group can be split, from coarsest to finest. Each expression must be non-decreasing
    in the sort order, such as a timestamp truncated to the hour.
    """

    groups: Groups
    by: Sequence[str]
    slices: Sequence[Column]


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value`` over the preceding rows, or the following rows if ``backwards`` is set."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    backwards: bool = False
    if_none: int | None = None

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
        window = Window.partitionBy(*partition_cols).orderBy(
            *(map(desc, order_cols) if self.backwards else order_cols)
        )
        result = self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return result if self.if_none is None else coalesce(result, lit(self.if_none))


def sum_before(value: Column | str) -> Running:
    """Build a running sum over the preceding rows, defaulting to 0."""
    return Running(F.sum, operator.add, value, if_none=0)


def max_before(value: Column | str) -> Running:
    """Build a running maximum over the preceding rows. Acts as ``lag`` on a struct that starts with the sort key."""
    return Running(F.max, greatest, value)


def min_after(value: Column | str) -> Running:
    """Build a running minimum over the following rows. Acts as ``lead`` on a struct that starts with the sort key."""
    return Running(F.min, least, value, backwards=True)


def slice_by_width(column: Column | str, width: int) -> Column:
    """Return a slice index that buckets a numeric column into ranges of size ``width``."""
    return floor(try_divide(column, lit(width)))


def slice_by_hour(timestamp_col: str) -> Column:
    """Return a slice index that buckets a timestamp column by hour."""
    return slice_by_width(unix_seconds(timestamp_col), 3600)


def order_by_number(groups: Groups, order_col: str, slice_width: int) -> Ordering:
    """Build an ordering on a non-null integer column."""
    return Ordering(groups, [order_col], [slice_by_width(order_col, slice_width)])


def _scan(
    rows: DataFrame,
    group_cols: Sequence[str],
    slice_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Running],
) -> DataFrame:
    partition_cols = [*group_cols, *slice_cols]
    window_exprs = {
        name: measure.over(partition_cols, order_cols)
        for name, measure in measures.items()
    }
    if not slice_cols:
        return rows.withColumns(window_exprs)

    slice_totals = rows.groupBy(*partition_cols).agg(
        *(
            measure.aggregate(measure.value).alias(f"_{name}")
            for name, measure in measures.items()
        )
    )
    slice_measures = {
        f"_{name}": replace(measure, value=f"_{name}")
        for name, measure in measures.items()
    }
    running_totals = _scan(
        slice_totals, group_cols, slice_cols[:-1], slice_cols[-1:], slice_measures
    )
    combined_exprs = {
        name: measure.combine(col(f"_{name}"), window_exprs[name])
        for name, measure in measures.items()
    }
    return (
        rows.join(running_totals, partition_cols, "left")
        .withColumns(combined_exprs)
        .drop(*slice_measures)
    )


def with_running_aggregates(
    rows: DataFrame, ordering: Ordering, **measures: Running
) -> DataFrame:
    """Add running aggregates over an ordering that has no ties."""
    slice_exprs = ordering.slices if ordering.groups.hot else []
    slice_cols = {f"_slice_{level}": expr for level, expr in enumerate(slice_exprs)}
    return _scan(
        rows.withColumns(slice_cols),
        ordering.groups.key,
        list(slice_cols),
        ordering.by,
        measures,
    ).drop(*slice_cols)


def with_cumulative_sums(
    rows: DataFrame,
    ordering: Ordering,
    *,
    with_ties: bool = False,
    **values: Column | str,
) -> DataFrame:
    """Add cumulative sums of ``values`` over the rows that are strictly earlier in ``ordering``.

    If ``with_ties`` is set, the sums also include the current row and its ties. In hot groups, tied rows are
    pre-aggregated, so any number of ties is supported.
    """
    if not ordering.groups.hot:
        window = ordering.groups.window.orderBy(*ordering.by).rangeBetween(
            Window.unboundedPreceding, with_ties - 1
        )
        return rows.withColumns(
            {
                name: zeroifnull(F.sum(value).over(window))
                for name, value in values.items()
            }
        )

    tie_key = [*ordering.groups.key, *ordering.by]
    tie_totals = rows.groupBy(tie_key).agg(
        *(F.sum(value).alias(f"tied_{name}") for name, value in values.items())
    )
    prefix_sums = with_running_aggregates(
        tie_totals, ordering, **{name: sum_before(f"tied_{name}") for name in values}
    )
    sum_exprs = (
        f"{name} + coalesce(tied_{name}, 0) AS {name}" if with_ties else name
        for name in values
    )
    return lookup(rows, prefix_sums.selectExpr(*tie_key, *sum_exprs), tie_key)


def with_rank(rows: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Add each row's rank in an ordering on non-null columns. Ties share a rank and leave a gap."""
    if not ordering.groups.hot:
        return rows.withColumn(
            output_col, rank().over(ordering.groups.window.orderBy(*ordering.by))
        )
    return with_cumulative_sums(rows, ordering, **{output_col: lit(1)}).withColumn(
        output_col, F.expr(f"int({output_col} + 1)")
    )


def with_trailing_aggregates(
    rows: DataFrame,
    ordering: Ordering,
    window_size: int,
    aggregates: Mapping[str, Column],
    block_rows: int = 10_000,
) -> DataFrame:
    """Add ``aggregates`` over a trailing window of up to ``window_size`` rows, excluding the current row.

    Rows in hot groups are numbered and processed in blocks. The last rows of each block are replicated into the next
    to complete its windows.
    """

    def build_window_exprs(groups: Groups) -> dict[str, Column]:
        window = groups.window.orderBy(*ordering.by).rowsBetween(-window_size, -1)
        return {name: aggregate.over(window) for name, aggregate in aggregates.items()}

    if not ordering.groups.hot:
        return rows.withColumns(build_window_exprs(ordering.groups))

    source_block = f"_ordinal DIV {block_rows}"
    return (
        with_running_aggregates(rows, ordering, _ordinal=sum_before(lit(1)))
        .withColumn(
            "_block",
            F.expr(
                f"explode(sequence({source_block}, (_ordinal + {window_size}) DIV {block_rows}))"
            ),
        )
        .withColumns(build_window_exprs(ordering.groups.divided_by("_block")))
        .filter(f"_block = {source_block}")
        .drop("_ordinal", "_block")
    )
