"""Streaming jobs for pit stop messages.

Duplicates must be dropped and late stops included no matter how late they arrive, which rules out a watermark. To avoid
unbounded streaming state, the stops are stored in a table and each micro-batch recomputes only the affected groups.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    date_from_unix_date,
    expr,
    window,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY, RACE_SCHEMA
from lapledger.functions.times import to_seconds
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.operators.intervals import with_session_start
from lapledger.operators.joins import sort_merge_join
from lapledger.operators.picks import first_per_key
from lapledger.plans.cleaning.stops import (
    SUMMARY_SCHEMA,
    summarize_stops,
    with_duration_ms,
    deduplicate_stops,
)
from lapledger.sources.history import DerivedTable
from lapledger.streaming.job import DerivedTableJob

_DAY_KEY = ("series", "year", "day")


def _summaries(stops: DataFrame) -> DataFrame:
    last_stops = stops.groupBy(RACE_DRIVER_KEY).agg(
        F.max("stopped_at").alias("last_stopped_at")
    )
    return sort_merge_join(summarize_stops(stops), last_stops, RACE_DRIVER_KEY)


class StopSummaries(DerivedTableJob):
    """Compute stop count and median duration per driver and race. Messages without a driver go to a side table."""

    @property
    def table(self) -> DerivedTable:
        stops_schema = f"stop_id bigint, {RACE_SCHEMA}, driver_id string, duration string, stopped_at timestamp"
        summaries_table = self._folders(
            "stop_summaries", f"{SUMMARY_SCHEMA}, last_stopped_at timestamp"
        )
        return DerivedTable(
            self._folders("driver_stops", stops_schema), summaries_table, _summaries
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            *super().start(stream.filter("driver_id IS NOT NULL")),
            self._set_aside(stream.filter("driver_id IS NULL"), "stops_without_driver"),
        ]


def _aggregate_windows(messages: DataFrame, days: Groups) -> DataFrame:
    unique_stops = first_per_key(
        messages, ["stop_id", "window_start", *days.key], ["stop_id"]
    )
    return unique_stops.groupBy(*days.key, "window_start").agg(
        count("*").alias("n_stops"),
        expr("count_if(duration_ms IS NULL) AS n_unreadable"),
        to_seconds(F.min("duration_ms")).alias("min_seconds"),
        to_seconds(F.max("duration_ms")).alias("max_seconds"),
    )


@dataclass(frozen=True)
class StopWindows(DerivedTableJob):
    """Aggregate pit stops per series over sliding event-time windows.

    Stops that are late or missing a timestamp go to a side table. A stop is late if it was received more than
    ``max_delay`` after its event time. This depends only on the message, whereas a watermark would drop different
    stops depending on micro-batch boundaries. A window may span races, so stops are stored and recomputed by series
    and the UTC day on which their window starts.
    """

    length: str = "10 minutes"
    slide: str = "5 minutes"
    max_delay: str = "1 hour"

    @property
    def table(self) -> DerivedTable:
        window_schema = "series string, year int, day int, window_start timestamp"
        metrics_schema = "n_stops bigint, n_unreadable bigint, min_seconds double, max_seconds double"
        partitioning = {"key": _DAY_KEY, "period": "year"}
        stops_table = self._folders(
            "windowed_stops",
            f"{window_schema}, stop_id bigint, duration_ms bigint",
            **partitioning,
        )
        windows_table = self._folders(
            "stop_windows", f"{window_schema}, {metrics_schema}", **partitioning
        )
        return DerivedTable(
            stops_table,
            windows_table,
            lambda df: apply_per_group(df, _DAY_KEY, _aggregate_windows),
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        delay_sql = "(unix_micros(received_at) - unix_micros(stopped_at)) * INTERVAL '0.000001' SECOND"
        is_on_time = expr(f"coalesce({delay_sql} <= INTERVAL {self.max_delay}, false)")
        windowed_stops = (
            with_duration_ms(stream.filter(is_on_time))
            .withColumn(
                "window_start", window("stopped_at", self.length, self.slide)["start"]
            )
            .withColumn("day", expr("int(floor(unix_seconds(window_start) / 86400))"))
            .withColumn("year", year(date_from_unix_date("day")))
        )
        return [
            *super().start(windowed_stops),
            self._set_aside(stream.filter(~is_on_time), "late_stops"),
        ]

    def read(self) -> DataFrame:
        return super().read().drop("year", "day")


def find_waves(stops: DataFrame, gap_seconds: int, min_stops: int) -> DataFrame:
    """Sessionize timestamped ``stops`` per race and return the sessions with at least ``min_stops`` distinct stops.

    A gap longer than ``gap_seconds`` starts a new session.
    """

    def aggregate_sessions(df: DataFrame, races: Groups) -> DataFrame:
        return (
            with_session_start(
                races.reusable(deduplicate_stops(df)),
                races,
                "stopped_at",
                gap_seconds,
                "first_at",
            )
            .groupBy(*RACE_KEY, "first_at")
            .agg(
                F.max("stopped_at").alias("last_at"),
                count("*").alias("n_stops"),
                count_distinct("driver_id").alias("n_drivers"),
            )
        )

    return apply_per_group(stops, RACE_KEY, aggregate_sessions).filter(
        f"n_stops >= {min_stops}"
    )


@dataclass(frozen=True)
class PitWaves(DerivedTableJob):
    """Detect waves of cars pitting together. A stop that arrives weeks late can still merge two waves."""

    gap_seconds: int = 30
    min_stops: int = 5

    @property
    def table(self) -> DerivedTable:
        stops_table = self._folders(
            "timed_stops",
            f"stop_id bigint, {RACE_SCHEMA}, driver_id string, stopped_at timestamp",
        )
        wave_schema = (
            "first_at timestamp, last_at timestamp, n_stops bigint, n_drivers bigint"
        )
        waves_table = self._folders("pit_waves", f"{RACE_SCHEMA}, {wave_schema}")
        return DerivedTable(
            stops_table,
            waves_table,
            lambda df: find_waves(df, self.gap_seconds, self.min_stops),
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return super().start(stream.filter("stopped_at IS NOT NULL"))
