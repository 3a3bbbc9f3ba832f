"""Incrementally updates the merged table from the pit stop and result streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapledger.domain import RACE_KEY, RACE_SCHEMA
from lapledger.operators.joins import union_all
from lapledger.plans.feeds.merge import MERGED_SCHEMA, Feeds, merged
from lapledger.sources.history import DerivedTable
from lapledger.sources.race_folders import RaceSet
from lapledger.sources.tables import declared_columns
from lapledger.streaming.job import DerivedTableJob

# Columns the merge needs from each feed, in addition to the race key.
_STOP_SCHEMA = "stop_id bigint, driver_id string, duration string"
_RESULT_SCHEMA = (
    "result_id bigint, row_idx int, pos string, car_no string, driver string, constructor string, laps string, "
    "time_retired string, grid string, points string"
)


def union_feeds(stop_messages: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Union the two streams so that one checkpoint tracks both. Each row has either ``stop_id`` or ``result_id``."""
    return union_all(stop_messages, result_rows)


@dataclass(frozen=True)
class MergedFeeds(DerivedTableJob):
    """Maintains the merged table from the ``union_feeds`` stream and the static ``driver_register`` and ``overrides``.

    A late-arriving row for the winner changes every finish time in its race, which a stream-stream join cannot express.
    The raw rows are stored instead, and each micro-batch recomputes the affected races with the batch job's merge code.
    """

    driver_register: DataFrame
    overrides: DataFrame

    @property
    def table(self) -> DerivedTable:
        raw_table = self._folders(
            "feed_rows", f"{RACE_SCHEMA}, {_STOP_SCHEMA}, {_RESULT_SCHEMA}"
        )
        return DerivedTable(
            raw_table, self._folders("merged_feeds", MERGED_SCHEMA), self._merge
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        # A race produces no output until it appears in both feeds, so skip cleaning its rows until then.
        races = rows.groupBy(RACE_KEY).agg(
            expr("count(stop_id) > 0 AND count(result_id) > 0 AS in_both")
        )
        rows = RaceSet.of(races.filter("in_both").select(RACE_KEY)).pick(rows)
        stop_messages = declared_columns(
            rows.filter("stop_id IS NOT NULL"), f"{RACE_SCHEMA}, {_STOP_SCHEMA}"
        )
        result_rows = declared_columns(
            rows.filter("result_id IS NOT NULL"), f"{RACE_SCHEMA}, {_RESULT_SCHEMA}"
        )
        return merged(
            Feeds(stop_messages, result_rows, self.driver_register, self.overrides),
            drop_result_copies=True,
        )
