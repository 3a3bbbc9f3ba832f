"""Partitioned tables where a run replaces only the races it processed, rewriting only their partitions.

A run's *scope* is a DataFrame of the keys it processed: races, series and seasons, or seasons. The entire scope is
replaced, so if a race no longer produces any rows, its existing rows are deleted.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, explode, expr, format_string, lit, pmod

from lapledger.domain import RACE_KEY
from lapledger.sources import csv_tables, filesystem
from lapledger.sources.tables import declared_columns, create_empty_df
from lapledger.workspace import materialize_with_metric

BUCKETS_SETTING = "spark.lapledger.raceBuckets"
DEFAULT_BUCKETS = 4
MAX_BROADCAST_RACES = 4_000_000
# A partition is compacted once it has more than this many files and their average size is small.
MAX_SMALL_FILES = 32

_SMALL_FILE_BYTES = 256 << 10
_READ_OPTIONS = {
    "csv": csv_tables.READ_OPTIONS,
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
_WRITE_OPTIONS = {
    "csv": csv_tables.WRITE_OPTIONS,
    "json": {},
    "parquet": {"compression": "zstd"},
}


def build_season_scope(spark: SparkSession, seasons: Sequence[int]) -> DataFrame:
    """Build a scope that covers all races in the given seasons."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(seasons)).cast("array<int>")).alias("season")
    )


def filter_by_scope(
    rows: DataFrame, scope: DataFrame | None, how: str = "semi"
) -> DataFrame:
    """Return the ``rows`` in ``scope``, or those outside it for an ``anti`` join. Without a scope, return all rows."""
    if scope is None:
        return rows
    scope_keys = scope.toDF(*(f"_scope_{name}" for name in scope.columns))
    return rows.join(
        scope_keys,
        expr(" AND ".join(f"{name} <=> _scope_{name}" for name in scope.columns)),
        how,
    )


def _key_hash(key: Sequence[str]) -> Column:
    return expr(f"xxhash64(concat_ws('/', {', '.join(key)}))")


@dataclass(frozen=True)
class RaceSet:
    """The races in a materialized ``scope``, matched by a 64-bit hash of their key.

    Hash collisions can match extra races, so use this only for work that is safe to recompute. If ``few`` is true (at
    most ``MAX_BROADCAST_RACES``), a broadcast join filters rows in the scan stage. Otherwise a sort-merge join is used.
    """

    scope: DataFrame
    few: bool

    @classmethod
    def of(cls, races: DataFrame) -> "RaceSet":
        """Build a ``RaceSet`` by materializing and counting a DataFrame of distinct keys."""
        scope, n_races = materialize_with_metric(races, count("*"))
        return cls(scope, n_races <= MAX_BROADCAST_RACES)

    def pick(self, rows: DataFrame, how: str = "semi") -> DataFrame:
        """Filter ``rows`` to these races, or exclude them with an ``anti`` join."""
        key_hash = _key_hash(self.scope.columns)
        hashes = self.scope.select(key_hash.alias("_race_hash"))
        return rows.join(
            hashes.hint("broadcast" if self.few else "merge"),
            key_hash == col("_race_hash"),
            how,
        )


@dataclass(frozen=True)
class PartitionedRaceTable:
    """A table of race data partitioned as ``season=.../bucket=...``, where the bucket is a hash of the race key.

    Races share files, since one file per race would create millions of small files. ``BUCKETS_SETTING`` sets the
    bucket count for a new table; small tables can disable ``bucketed`` to use a single bucket. For entities other than
    races, set ``key`` to their key columns and ``period`` to the key column to partition by instead of the season.
    Concurrent writers to a table are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    key: Sequence[str] = tuple(RACE_KEY)
    period: str = "season"
    bucketed: bool = True

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``scope`` is given, return only its rows and prune all other partitions."""
        if scope is not None:
            return filter_by_scope(self._scan(self._folders_of(scope)), scope)
        return self._scan([""] if filesystem.exists(self.spark, self.path) else [])

    def read_buckets(self, scope: DataFrame) -> DataFrame:
        """Read all rows from the partitions that overlap ``scope``."""
        return self._scan(self._folders_of(scope))

    def append(self, rows: DataFrame, scope: DataFrame) -> None:
        """Append ``rows``, which must all be in ``scope``. Existing files are rewritten only for compaction."""
        self.recover()
        if partitions_to_compact := self._crowded(self._folders_of(scope)):
            self._rewrite(self._scan(partitions_to_compact), partitions_to_compact)
        writer = self._writer(
            self._with_bucket(rows.transform(declared_columns, self.schema))
        )
        writer.partitionBy(self.period, "bucket").save(self.path, mode="append")

    def revise(self, rows: DataFrame, races: RaceSet) -> None:
        """Like ``replace``, but copy each partition's other races without a shuffle unless compaction is needed."""
        self.recover()
        rows = rows.transform(declared_columns, self.schema)
        if not (existing_partitions := self._folders_of(races.scope)):
            self._overwrite_folders(rows)
            return
        if skip_rebalance := not self._crowded(existing_partitions):
            rows = self._by_folder(rows).drop("bucket")
        self._rewrite(
            rows.unionByName(races.pick(self._scan(existing_partitions), "anti")),
            existing_partitions,
            skip_rebalance,
        )

    def replace(self, rows: DataFrame, scope: DataFrame) -> None:
        """Replace the data in ``scope`` with ``rows``, which must all be in it. Only its partitions are rewritten."""
        self.recover()
        rows = rows.transform(declared_columns, self.schema)
        if not (existing_partitions := self._folders_of(scope)):
            self._overwrite_folders(rows)
            return
        if scope.columns != [self.period]:
            rows = rows.unionByName(
                filter_by_scope(self._scan(existing_partitions), scope, "anti")
            )
        self._rewrite(rows, existing_partitions)

    def _rewrite(
        self, rows: DataFrame, folders: Sequence[str], laid_out: bool = False
    ) -> None:
        # Overwriting a partition is not atomic, so stage its complete new contents first.
        staging_dir = filesystem.TempFolder(
            self.spark, f"{self.path}/_staged", outlives_application=True
        )
        rows.write.parquet(staging_dir.path, mode="append", **_WRITE_OPTIONS["parquet"])
        pending = {"rows": staging_dir.path, "folders": folders, "laid_out": laid_out}
        filesystem.write_marker(
            self.spark, f"{self.path}/_pending", json.dumps(pending)
        )
        self.recover()
        staging_dir.discard()

    def recover(self) -> None:
        """Complete the pending partition rewrite, if there is one."""
        if not (
            pending_json := filesystem.read_marker(self.spark, f"{self.path}/_pending")
        ):
            return
        pending = json.loads(pending_json)
        rows = self.spark.read.schema(self.schema).parquet(pending["rows"])
        self._overwrite_folders(rows, pending.get("laid_out", False))
        for stale_partition in set(pending["folders"]) - set(
            self._folders_of(rows.select(*self.key))
        ):
            self._writer(rows.drop(self.period).limit(0)).save(
                f"{self.path}/{stale_partition}"
            )
        filesystem.write_marker(self.spark, f"{self.path}/_pending")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        if not self.bucketed:
            return rows.withColumn("bucket", lit(0))
        marker_path = f"{self.path}/_buckets"
        if not (n_buckets := filesystem.read_marker(self.spark, marker_path)):
            n_buckets = self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            filesystem.write_marker(self.spark, marker_path, n_buckets)
        return rows.withColumn("bucket", pmod(_key_hash(self.key), lit(int(n_buckets))))

    def _by_folder(self, rows: DataFrame) -> DataFrame:
        # Rebalancing produces well-sized files and splits large partitions across tasks.
        return self._with_bucket(rows).hint("rebalance", self.period, "bucket")

    def _crowded(self, folders: Sequence[str]) -> list[str]:
        def needs_compaction(partition: str) -> bool:
            n_files, n_bytes = filesystem.count_files_and_bytes(
                self.spark, f"{self.path}/{partition}"
            )
            return n_files > max(MAX_SMALL_FILES, n_bytes / _SMALL_FILE_BYTES)

        return list(filter(needs_compaction, folders))

    def _folders_of(self, scope: DataFrame) -> list[str]:
        """Return the existing partitions that may contain rows in ``scope``, as paths relative to the table root."""

        def list_partitions(parent: str, column: str) -> list[str]:
            names = filesystem.list_names(self.spark, f"{self.path}/{parent}")
            return [
                f"{parent}{name}/" for name in names if name.startswith(f"{column}=")
            ]

        if not (existing_periods := list_partitions("", self.period)):
            return []
        path_col = format_string(f"{self.period}=%d/", self.period)
        if set(self.key) <= set(scope.columns):
            scope, path_col = self._with_bucket(scope), format_string(
                "%sbucket=%d/", path_col, "bucket"
            )
        targets = {name for [name] in scope.select(path_col).distinct().collect()}
        periods = {name.partition("/")[0] + "/" for name in targets}.intersection(
            existing_periods
        )
        return [
            name
            for period in sorted(periods)
            for name in list_partitions(period, "bucket")
            if {period, name} & targets
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **_READ_OPTIONS[self.file_format]
        )
        paths = [f"{self.path}/{name}" for name in folders]
        return reader.load(paths, self.file_format).transform(
            declared_columns, self.schema
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.format(self.file_format)
            .mode("overwrite")
            .options(**_WRITE_OPTIONS[self.file_format])
        )

    def _overwrite_folders(self, rows: DataFrame, laid_out: bool = False) -> None:
        writer = self._writer(
            self._with_bucket(rows) if laid_out else self._by_folder(rows)
        )
        writer.partitionBy(self.period, "bucket").save(
            self.path, partitionOverwriteMode="dynamic"
        )
