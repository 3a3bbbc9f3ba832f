"""Base classes for streaming jobs, providing triggers, checkpoints and restart-safe sinks."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapledger.sources.history import DerivedTable
from lapledger.sources.incremental import KeyedTable
from lapledger.sources.race_folders import PartitionedRaceTable
from lapledger.workspace import short_lived_tables

# Late data is never dropped, so state is never evicted. RocksDB keeps it on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Each task sorts its rows by output partition before writing, so keep input splits small to avoid spilling.
_QUERY_SETTINGS = {**_STATE_SETTINGS, "spark.sql.files.maxPartitionBytes": "16m"}
_settings_lock = threading.Lock()


@contextmanager
def _apply_query_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the query settings that are unset in the session. A query copies its settings at startup."""
    with _settings_lock:
        unset_keys = [
            name for name in _QUERY_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _QUERY_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``output_dir`` and resumes from them on restart.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it processes all available data
    and terminates.
    """

    spark: SparkSession
    output_dir: str
    _: KW_ONLY
    interval: str | None = None

    @abstractmethod
    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def run(self, stream: DataFrame) -> DataFrame:
        """Start the job, wait for it to terminate, and return its output."""
        queries = self.start(stream)
        try:
            active_queries = queries
            # Poll the queries in turn so that a failure in any of them is detected.
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _begin(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _apply_query_settings(self.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output_dir}/_progress/{name}"
            )

    def _for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with short_lived_tables():
                process_batch(batch, batch_id)

        return self._begin(
            stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup),
            "main",
        )

    def _upsert_into(self, stream: DataFrame, table: KeyedTable) -> StreamingQuery:
        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id >= table.next_batch_id():
                table.upsert(batch, batch_id)
            else:
                # This batch is already committed, but it must still be computed for the query's state to advance.
                batch.write.format("noop").mode("append").save()

        return self._for_each_batch(stream, upsert_batch)

    def _set_aside(self, stream: DataFrame, name: str) -> StreamingQuery:
        return self._begin(
            stream.writeStream.format("parquet").option(
                "path", f"{self.output_dir}/{name}"
            ),
            name,
        )


class DerivedTableJob(StreamJob):
    """A job that adds each micro-batch to a ``DerivedTable``, so it needs no streaming state."""

    @property
    @abstractmethod
    def table(self) -> DerivedTable:
        """The table that stores the job's inputs and results."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(stream, lambda batch, _: self.table.add(batch))]

    def read(self) -> DataFrame:
        return self.table.results.read()

    def _folders(
        self, name: str, schema: str, **table_options: str | Sequence[str]
    ) -> PartitionedRaceTable:
        return PartitionedRaceTable(
            self.spark, f"{self.output_dir}/{name}", schema, **table_options
        )
