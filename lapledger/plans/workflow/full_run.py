"""Runs the full pipeline, from stored pages and API responses to the merged table, in resumable stages."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from lapledger.domain import RACE_KEY, RACE_SCHEMA, RESULT_SEASONS, STOP_SEASONS
from lapledger.functions.headers import LABELLED_CELLS_SCHEMA
from lapledger.functions.urls import DEFAULT_SITES, Sites
from lapledger.operators.joins import union_all
from lapledger.plans.cleaning.results import races_without_base_time
from lapledger.plans.crawl import links
from lapledger.plans.crawl import stage as crawl_stage
from lapledger.plans.crawl.tables import extract_result_records
from lapledger.plans.merging.export import write_merged_export
from lapledger.plans.merging.join import MERGED_SCHEMA, merge_races, find_unpaired_races
from lapledger.plans.timing import stage as timing_stage
from lapledger.sources import filesystem
from lapledger.sources.race_folders import PartitionedRaceTable, build_season_scope
from lapledger.sources.tables import read_table, save_table
from lapledger.workspace import materialize, materialize_with_metric, run_concurrently

_log = logging.getLogger(__name__)

# Maps each stage to the downstream stages whose outputs are invalidated when it reruns.
DEPENDENT_STAGES = {
    "pages": ["merge"],
    "drivers": ["stops", "merge"],
    "stops": ["merge"],
    "merge": [],
}


@dataclass(frozen=True)
class RunResult:
    """The saved results of a full run."""

    merged: DataFrame
    unpaired_races: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class FullRun:
    """A pipeline run over the input tables in ``data_dir``. Stages exchange data through outputs in ``output_dir``.

    A stage's completion marker records the run's settings and is written only after all its outputs are saved, so
    partial output or output for other seasons is never treated as finished. A run overwrites only the races it
    covers. If ``as_of`` is set, only data fetched before that time is read.
    ``extra_headers`` lists the page columns to include as separate columns in the export.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    result_seasons: Sequence[int] = RESULT_SEASONS
    stop_seasons: Sequence[int] = STOP_SEASONS
    sites: Sites = DEFAULT_SITES
    extra_headers: Sequence[str] = ()
    as_of: datetime | None = None

    def start(self) -> RunResult:
        """Run every stage, regardless of any existing output."""
        self._mark_unfinished(list(DEPENDENT_STAGES))
        return self.resume()

    def resume(self) -> RunResult:
        """Run the unfinished stages."""
        self._finish_sources()
        self.finish("merge")
        return self._result()

    def rerun(self, races: DataFrame, load_no: int) -> RunResult:
        """Reprocess ``races`` through all stages, tagging their rows with ``load_no`` and leaving others unchanged.

        Only their partitions are read and overwritten. The driver table, the export and the combined reject table
        are rewritten in full. Safe to retry if interrupted.
        """
        races = materialize(races.select(RACE_KEY).dropna().distinct())

        def run_timing_stages() -> None:
            self._run_drivers()
            self._run_stops(races, load_no)

        run_concurrently(self.spark, lambda: self._run_pages(races), run_timing_stages)
        self._run_merge(races, load_no)
        return self._result()

    def unpaired_races(self) -> DataFrame:
        """Return the races found in only one ``source``. Runs only the unfinished stages upstream of the merge."""
        self._finish_sources()
        return _find_unpaired_races(self._summaries.read(), self._pages.read())

    def _finish_sources(self) -> None:
        """Run the unfinished source stages, with the page stage running concurrently with the timing stages."""
        if not all(map(self.is_finished, DEPENDENT_STAGES)):
            # Invalidate the merge marker up front so the two branches never write it concurrently.
            self._mark_unfinished(["merge"])
        run_concurrently(
            self.spark,
            lambda: self.finish("pages"),
            lambda: self.finish("drivers", "stops"),
        )

    def finish(self, *stages: str) -> None:
        """Run ``stages`` in order, skipping any that are already finished."""
        stage_runners: dict[str, Callable[[], None]] = {
            "pages": self._run_pages,
            "drivers": self._run_drivers,
            "stops": self._run_stops,
            "merge": self._run_merge,
        }
        for stage in stages:
            if self.is_finished(stage):
                _log.info("Stage %s is already finished in %s", stage, self.output_dir)
                continue
            _log.info("Running stage %s into %s", stage, self.output_dir)
            self._mark_unfinished([*DEPENDENT_STAGES[stage], stage])
            stage_runners[stage]()
            filesystem.write_marker(
                self.spark, self._note_path(stage), self._settings(stage)
            )

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage has a completion marker that matches this run's settings."""
        return filesystem.read_marker(
            self.spark, self._note_path(stage)
        ) == self._settings(stage)

    def _note_path(self, stage: str) -> str:
        return f"{self.output_dir}/_stages/{stage}.json"

    def _settings(self, stage: str) -> str:
        stage_settings = {
            "pages": sorted(self.result_seasons),
            "stops": sorted(self.stop_seasons),
            "merge": self.extra_headers,
        }
        input_settings = {
            "data_dir": self.data_dir,
            "as_of": str(self.as_of),
            **vars(self.sites),
        }
        return json.dumps(
            {**input_settings, stage: list(stage_settings.get(stage, ()))}
        )

    def _mark_unfinished(self, stages: Sequence[str]) -> None:
        for path in map(self._note_path, stages):
            if filesystem.read_marker(self.spark, path):
                filesystem.write_marker(self.spark, path)

    def _fetched(self, table_name: str) -> DataFrame:
        fetch_log = read_table(self.spark, self.data_dir, table_name)
        return (
            fetch_log.filter(col("fetched_at") < self.as_of)
            if self.as_of
            else fetch_log
        )

    @property
    def _pages(self) -> PartitionedRaceTable:
        return crawl_stage.get_page_table(self.spark, self.output_dir)

    @property
    def _summaries(self) -> PartitionedRaceTable:
        return timing_stage.get_summary_table(self.spark, self.output_dir)

    @property
    def _merged(self) -> PartitionedRaceTable:
        schema = f"{MERGED_SCHEMA}, unknown_cells {LABELLED_CELLS_SCHEMA}, load_no int"
        return PartitionedRaceTable(self.spark, f"{self.output_dir}/merged", schema)

    @property
    def _findings(self) -> PartitionedRaceTable:
        """The merge stage's data quality table: races with only one ``source``, and rejects with their ``reason``."""
        schema = f"{RACE_SCHEMA}, source string, url string, reason string"
        return PartitionedRaceTable(
            self.spark, f"{self.output_dir}/merge_findings", schema, bucketed=False
        )

    def _result(self) -> RunResult:
        unpaired_races = (
            self._findings.read()
            .filter("source IS NOT NULL")
            .select(*RACE_KEY, "source")
        )
        return RunResult(
            self._merged.read(),
            unpaired_races,
            self.spark.read.parquet(f"{self.output_dir}/rejects"),
        )

    def _run_pages(self, races: DataFrame | None = None) -> None:
        crawl_result = links.crawl(
            self._fetched("page_fetches"), self.result_seasons, self.sites, races
        )
        run_concurrently(
            self.spark,
            *(
                partial(save_output, crawl_result, self.output_dir)
                for save_output in crawl_stage.ALL_OUTPUTS
            ),
        )

    def _run_drivers(self) -> None:
        timing_stage.run_driver_stage(
            self._fetched("api_responses"), self.output_dir, self.sites
        )

    def _run_stops(self, races: DataFrame | None = None, load_no: int = 1) -> None:
        timing_stage.run_stop_stage(
            self._fetched("api_responses"),
            self.output_dir,
            self.stop_seasons,
            self.sites,
            load_no=load_no,
            scope=races,
        )

    def _run_merge(self, races: DataFrame | None = None, load_no: int = 1) -> None:
        scope = (
            build_season_scope(self.spark, [*self.result_seasons, *self.stop_seasons])
            if races is None
            else races
        )
        pages, (summaries, seasons_with_stops) = run_concurrently(
            self.spark,
            lambda: self._pages.read(scope),
            lambda: materialize_with_metric(
                self._summaries.read(scope), collect_set("season")
            ),
        )
        records = extract_result_records(pages.filter("chosen"))

        def save_merged() -> None:
            overrides = read_table(self.spark, self.data_dir, "number_overrides")
            merged = merge_races(
                summaries,
                records.filter(col("season").isin(seasons_with_stops)),
                overrides,
            )
            self._merged.replace(merged.withColumn("load_no", lit(load_no)), scope)
            write_merged_export(
                self._merged.read(), self.output_dir, self.extra_headers
            )

        def save_findings() -> None:
            superseded_pages = pages.filter("NOT chosen").selectExpr(
                *RACE_KEY, "url", "'superseded_page' AS reason"
            )
            missing_base_time = races_without_base_time(records).withColumn(
                "reason", lit("no_base_time")
            )
            self._findings.replace(
                union_all(
                    _find_unpaired_races(summaries, pages),
                    superseded_pages,
                    missing_base_time,
                ),
                scope,
            )
            save_table(self._all_rejects(), self.output_dir, "rejects")

        run_concurrently(self.spark, save_merged, save_findings)

    def _all_rejects(self) -> DataFrame:
        rejects_by_stage = {
            "pages": crawl_stage.get_reject_table(self.spark, self.output_dir).read(),
            "drivers": self.spark.read.parquet(
                f"{self.output_dir}/{timing_stage.DRIVER_REJECTS_TABLE}"
            ),
            "stops": timing_stage.reject_folders(self.spark, self.output_dir).read(),
            "merge": self._findings.read().filter("reason IS NOT NULL"),
        }
        tagged_rejects = (
            rejects.withColumn("stage", lit(stage))
            for stage, rejects in rejects_by_stage.items()
        )
        return union_all(*tagged_rejects).select("stage", "url", *RACE_KEY, "reason")


def _find_unpaired_races(summaries: DataFrame, pages: DataFrame) -> DataFrame:
    sources = summaries.selectExpr(*RACE_KEY, "'API' AS source"), pages.selectExpr(
        *RACE_KEY, "'WIKI' AS source"
    )
    return find_unpaired_races(union_all(*sources))
