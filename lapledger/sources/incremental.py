"""Parquet tables that are written incrementally in batches.

Each batch is written to its own directory and committed with a marker file, so partially written batches are never
read and replayed batches are not applied twice. Concurrent writers to a table are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapledger.operators.picks import latest_per_key
from lapledger.sources import filesystem
from lapledger.sources.tables import create_empty_df


@dataclass(frozen=True)
class BatchLog:
    """An append-only table."""

    spark: SparkSession
    path: str
    schema: str

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name)
            for name in filesystem.list_names(self.spark, f"{self.path}/_finished")
        )

    def folder(self, batch_id: int) -> str:
        """Return the data directory for a batch."""
        return f"{self.path}/batch-{batch_id:08d}"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, unless ``batch_id`` is already committed."""
        commit_marker = f"{self.path}/_finished/{batch_id}"
        if not filesystem.exists(self.spark, commit_marker):
            rows.write.mode("overwrite").parquet(self.folder(batch_id))
            filesystem.write_marker(self.spark, commit_marker)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self.folder(batch_id)
            for batch_id in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as a snapshot plus a changelog of later batches.

    For each key, the row with the highest ``version`` columns is kept, with ties broken by the latest batch.
    Write cost scales with the batch size, not the table size. Every ``snapshot_every`` batches the changelog is
    compacted into a new snapshot to keep reads cheap. Batch IDs must be increasing.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    snapshot_every: int = 20

    def _log(self, name: str) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.path}/{name}", f"{self.schema}, _batch bigint"
        )

    def _live(self) -> tuple[int, BatchLog]:
        """Return the latest snapshot ID (-1 if none) and the changelog after it, which compaction keeps short."""
        snapshot_id = int(
            filesystem.read_marker(self.spark, f"{self.path}/_snapshot")
            or self._find_snapshot()
        )
        return snapshot_id, self._log(f"changes/from-{snapshot_id + 1}")

    def _find_snapshot(self) -> int:
        return max(self._log("snapshots").batch_ids(), default=-1)

    def _current(self) -> DataFrame:
        snapshot_id, changelog = self._live()
        snapshot = self._log("snapshots").read(
            [snapshot_id] if snapshot_id >= 0 else []
        )
        return latest_per_key(
            snapshot.unionByName(changelog.read()), self.key, [*self.version, "_batch"]
        )

    def next_batch_id(self) -> int:
        """Return the lowest valid ID for a new batch."""
        snapshot_id, changelog = self._live()
        return max(changelog.batch_ids(), default=snapshot_id) + 1

    def read(self) -> DataFrame:
        """Read the current state of the table. Later batches do not affect the returned DataFrame."""
        return self._current().drop("_batch")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key, keeping any existing row that has a higher version."""
        snapshot_id, changelog = self._live()
        if batch_id <= snapshot_id:
            return
        changelog.append(
            rows.withColumn("_batch", lit(batch_id).cast("bigint")), batch_id
        )
        if len(batch_ids := changelog.batch_ids()) >= self.snapshot_every:
            self._log("snapshots").append(self._current(), batch_ids[-1])
            filesystem.write_marker(
                self.spark, f"{self.path}/_snapshot", str(batch_ids[-1])
            )

    def superseded_folders(self) -> list[str]:
        """List directories superseded by the latest snapshot. Retention is up to the owner, so none are deleted."""
        snapshots = self._log("snapshots")
        latest_id = self._live()[0]
        old_ids = [
            snapshot_id
            for snapshot_id in [-1, *snapshots.batch_ids()]
            if snapshot_id < latest_id
        ]
        return [
            *map(snapshots.folder, old_ids[1:]),
            *(f"{self.path}/changes/from-{old_id + 1}" for old_id in old_ids),
        ]
