"""Retains input history for derived tables where a single new row requires recomputing its entire race."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapledger.operators.picks import latest_per_key
from lapledger.sources.race_folders import PartitionedRaceTable, RaceSet
from lapledger.sources.tables import declared_columns
from lapledger.workspace import materialize, run_concurrently, tasks_sized_for


@dataclass(frozen=True)
class DerivedTable:
    """A ``results`` table computed per race by ``derive``, together with the accumulated ``inputs``.

    Input rows are deduplicated on ``identity``, keeping the row with the highest ``version`` columns. Adding rows is
    therefore idempotent, so an interrupted update is safe to retry.

    Without an ``identity``, input is append-only, which is much cheaper. ``derive`` must then deduplicate it.
    """

    inputs: PartitionedRaceTable
    results: PartitionedRaceTable
    derive: Callable[[DataFrame], DataFrame]
    identity: Sequence[str] = ()
    version: Sequence[str] = ()

    def add(self, new_rows: DataFrame) -> None:
        """Store ``new_rows`` and recompute the affected races, reading only their partitions."""
        new_rows = new_rows.transform(declared_columns, self.inputs.schema)
        if self.identity:
            self._upsert(materialize(new_rows))
        else:
            self._append(new_rows)

    def _touched(self, new_rows: DataFrame) -> RaceSet:
        return RaceSet.of(new_rows.select(*self.inputs.key).distinct())

    def _append(self, new_rows: DataFrame) -> None:
        affected_races = self._touched(new_rows)
        self.inputs.append(new_rows, affected_races.scope)
        stored_rows = self.inputs.read_buckets(affected_races.scope)
        with tasks_sized_for(self.inputs.spark, stored_rows.count()):
            self.results.revise(
                self.derive(affected_races.pick(stored_rows)), affected_races
            )

    def _upsert(self, new_rows: DataFrame) -> None:
        affected_races = self._touched(new_rows)
        self.inputs.recover()
        stored_rows = self.inputs.read_buckets(affected_races.scope)
        with tasks_sized_for(
            self.inputs.spark, stored_rows.unionByName(new_rows).count()
        ):
            combined = affected_races.pick(stored_rows).unionByName(new_rows)
            latest = materialize(
                latest_per_key(
                    combined,
                    [*self.identity, *self.inputs.key],
                    self.version or self.identity,
                )
            )
            run_concurrently(
                self.inputs.spark,
                lambda: self.inputs.revise(latest, affected_races),
                lambda: self.results.revise(self.derive(latest), affected_races),
            )
