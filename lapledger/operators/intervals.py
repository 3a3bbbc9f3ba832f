"""Interval overlap counts and event sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, unix_seconds

from lapledger.operators.groups import Groups
from lapledger.operators.joins import lookup
from lapledger.operators.ordered import (
    Ordering,
    order_by_number,
    max_before,
    slice_by_width,
    with_running_aggregates,
    with_cumulative_sums,
)

_CELLS_PER_SLICE = 20_000


def count_overlaps(
    intervals: DataFrame, groups: Groups, id_col: str, slice_width: int
) -> DataFrame:
    """For each non-empty integer interval ``[start, end)``, count the others that overlap it and that cover ``start``.

    Returns the group key, ``id_col``, ``n_overlaps`` and ``n_at_start``. Both counts are derived from the cumulative
    number of starts and ends in the group at each boundary, which avoids pairwise comparisons.
    """
    interval_key = [*groups.key, id_col]
    # Ends sort before starts at the same time, so adjacent intervals do not count as overlapping.
    boundaries = intervals.selectExpr(
        *interval_key,
        "stack(2, start * 2 + 1, 1, 0, end * 2, 0, 1) AS (tick, begins, ends)",
    )
    time_ordering = order_by_number(groups, "tick", 2 * slice_width)
    return (
        with_cumulative_sums(
            boundaries, time_ordering, with_ties=True, begun="begins", ended="ends"
        )
        .groupBy(interval_key)
        .agg(
            expr("sum(ends * begun - begins * ended) - 1 AS n_overlaps"),
            expr("sum(begins * (begun - ended)) - 1 AS n_at_start"),
        )
    )


def with_session_start(
    events: DataFrame,
    groups: Groups,
    timestamp_col: str,
    gap_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add each event's session start time. An inactivity gap longer than ``gap_seconds`` ends a session.

    Events in hot groups are first aggregated into time buckets of ``gap_seconds``. Events in the same bucket always
    belong to the same session, so only the buckets need sorting.
    """

    def sessionize(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        ordering = Ordering(
            groups,
            [start_col],
            [slice_by_width(unix_seconds(start_col), gap_seconds * _CELLS_PER_SLICE)],
        )
        is_same_session = f"unix_micros({start_col}) - unix_micros(_previous) <= {gap_seconds * 1_000_000}"
        marked_spans = with_running_aggregates(
            spans, ordering, _previous=max_before(end_col)
        ).withColumn("_opens", expr(f"IF({is_same_session}, NULL, {start_col})"))
        # Break timestamp ties so the event that starts the session also sorts first in the second pass.
        tiebreak_ordering = Ordering(groups, [start_col, "_previous"], ordering.slices)
        return (
            with_running_aggregates(
                marked_spans, tiebreak_ordering, _opened=max_before("_opens")
            )
            .withColumn(output_col, coalesce("_opens", "_opened"))
            .drop("_previous", "_opens", "_opened")
        )

    if not groups.hot:
        return sessionize(events, timestamp_col, timestamp_col)

    bucket_key = [*groups.key, "_cell"]
    bucketed_events = events.withColumn(
        "_cell", slice_by_width(unix_seconds(timestamp_col), gap_seconds)
    )
    buckets = bucketed_events.groupBy(bucket_key).agg(
        F.min(timestamp_col).alias("_first"), F.max(timestamp_col).alias("_last")
    )
    return lookup(
        bucketed_events,
        sessionize(groups.reusable(buckets), "_first", "_last").select(
            *bucket_key, output_col
        ),
        bucket_key,
    ).drop("_cell")
