"""Entry points for end-to-end pipeline runs and incremental updates to their outputs."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.domain import RACE_KEY, RESULT_SEASONS, STOP_SEASONS
from lapledger.plans.archive.stage import merge_files
from lapledger.plans.crawl.links import crawl
from lapledger.plans.feeds.merge import Feeds, merged
from lapledger.plans.merging.join import MERGED_COLUMNS
from lapledger.plans.timing import payloads
from lapledger.plans.timing import stage as timing_stage
from lapledger.plans.workflow.control_totals import compute_control_totals
from lapledger.plans.workflow.full_run import FullRun
from lapledger.plans.workflow.intakes import union_intakes
from lapledger.plans.workflow.race_files import save_race_files
from lapledger.plans.workflow.updates import DriverRegisterStore, StopSummaryStore
from lapledger.sources import filesystem
from lapledger.sources.race_folders import build_season_scope
from lapledger.sources.tables import read_table, save_table
from lapledger.workspace import new_output_path, run_concurrently


def end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    result_seasons: Sequence[int] = RESULT_SEASONS,
    stop_seasons: Sequence[int] = STOP_SEASONS,
) -> DataFrame:
    """Run all stages from stored pages and responses, save every output, and return the merged table.

    Use ``FullRun.start`` to also get the races found in only one source and the rejected inputs.
    """
    run = FullRun(
        spark,
        data_dir,
        output_dir or new_output_path(spark, "end_to_end"),
        result_seasons,
        stop_seasons,
    )
    return run.start().merged.select(MERGED_COLUMNS)


def resume_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a run during the stop stage, resume it, and return the merged table."""
    output_dir = output_dir or new_output_path(spark, "resume_end_to_end")
    interrupted_run = FullRun(spark, data_dir, output_dir)

    def run_partial_stop_stage() -> None:
        """Simulate a crash in the stop stage by saving some seasons without writing the completion marker."""
        interrupted_run.finish("drivers")
        if not interrupted_run.is_finished("stops"):
            timing_stage.run_stop_stage(
                read_table(spark, data_dir, "api_responses"),
                output_dir,
                STOP_SEASONS[:2],
            )

    run_concurrently(
        spark, lambda: interrupted_run.finish("pages"), run_partial_stop_stage
    )
    return FullRun(spark, data_dir, output_dir).resume().merged.select(MERGED_COLUMNS)


def unmatched_races(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the races of a full run found in only one ``source``. Finished stages in ``output_dir`` are reused."""
    return FullRun(
        spark, data_dir, output_dir or new_output_path(spark, "unmatched_races")
    ).unpaired_races()


def run_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rejects from every stage of a full run, with reasons. A finished run in ``output_dir`` is reused."""
    return (
        FullRun(spark, data_dir, output_dir or new_output_path(spark, "run_rejects"))
        .resume()
        .rejects
    )


def run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stops and result records of a full run that reach the merged table, and those dropped at each step."""
    crawl_result, parsed_responses = run_concurrently(
        spark,
        lambda: crawl(read_table(spark, data_dir, "page_fetches")),
        lambda: timing_stage.materialize_payloads(
            read_table(spark, data_dir, "api_responses"), payloads.REQUEST_KINDS
        ),
    )
    return compute_control_totals(
        crawl_result, parsed_responses, read_table(spark, data_dir, "number_overrides")
    )


def rerun_chosen_races(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: DataFrame | None = None,
    since: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Reprocess only ``races`` in the output of a baseline run as of ``since``, and return the merged table.

    If the output is empty, the baseline run populates it first. ``races`` defaults to the races that run left unpaired
    from the first pit stop season onward, plus those whose stops were fetched at or after ``since``.
    """
    output_dir = output_dir or new_output_path(spark, "rerun_chosen_races")
    baseline_result = FullRun(spark, data_dir, output_dir, as_of=since).resume()
    if races is None:
        new_responses = read_table(spark, data_dir, "api_responses").filter(
            col("fetched_at") >= since
        )
        unpaired_races = baseline_result.unpaired_races.filter(
            col("season") >= min(STOP_SEASONS)
        )
        races = unpaired_races.select(RACE_KEY).union(
            payloads.filter_responses_by_kind(new_responses, ["stops"]).select(RACE_KEY)
        )
    return (
        FullRun(spark, data_dir, output_dir)
        .rerun(races, load_no=2)
        .merged.select(*MERGED_COLUMNS, "load_no")
    )


def export_race_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the classifications and stop summaries as a table of race files that ``merge_sources`` can read."""
    responses = timing_stage.filter_by_seasons(
        read_table(spark, data_dir, "api_responses"), STOP_SEASONS
    )
    crawl_result, parsed_responses = run_concurrently(
        spark,
        lambda: crawl(read_table(spark, data_dir, "page_fetches")),
        lambda: timing_stage.materialize_payloads(responses, payloads.REQUEST_KINDS),
    )
    return save_race_files(
        crawl_result,
        parsed_responses,
        output_dir or new_output_path(spark, "export_race_files"),
    ).drop("modified_at")


def merge_all_intakes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge results with pit stops for the crawl, archive and feed sources, and save their union as one table."""
    output_dir = output_dir or new_output_path(spark, "merge_all_intakes")
    files = read_table(spark, data_dir, "data_files")
    overrides = read_table(spark, data_dir, "number_overrides")
    merged_by_intake = {
        "crawl": end_to_end(spark, data_dir, output_dir),
        "archive": merge_files(files, overrides),
        "feed": merged(Feeds.read(spark, data_dir)),
    }
    combined = union_intakes(
        merged_by_intake, read_table(spark, data_dir, "championships")
    )
    return save_table(combined, output_dir, "merged_intakes")


def backfill_seasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: Sequence[Sequence[int]] = (STOP_SEASONS, (2023, 2024)),
) -> DataFrame:
    """Backfill the stop summary table once per list of seasons in ``loads``. Each load overwrites only its seasons."""
    output_dir = output_dir or new_output_path(spark, "backfill_seasons")
    responses = read_table(spark, data_dir, "api_responses")
    timing_stage.run_driver_stage(responses, output_dir)
    for load_no, seasons in enumerate(loads, start=1):
        timing_stage.run_stop_stage(
            responses,
            output_dir,
            seasons,
            load_no=load_no,
            scope=build_season_scope(spark, seasons),
        )
    return timing_stage.get_summary_table(spark, output_dir).read()


def refresh_changed_races(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge the responses fetched at or after ``since`` into the stored stop summaries, and return the changes.

    An empty store is first initialized from the earlier responses.
    """
    store = StopSummaryStore(
        spark, output_dir or new_output_path(spark, "refresh_changed_races")
    )
    responses = read_table(spark, data_dir, "api_responses")
    is_new = col("fetched_at") >= since
    if not filesystem.exists(
        spark, initial_load_marker := f"{store.output_dir}/_summaries_filled"
    ):
        store.apply(responses.filter(~is_new))
        filesystem.write_marker(spark, initial_load_marker)
    return store.refresh(responses.filter(is_new))


def upsert_driver_numbers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert driver entries into the stored driver table in batches, in arrival order, and return the table."""
    store = DriverRegisterStore(
        spark, output_dir or new_output_path(spark, "upsert_driver_numbers")
    )
    entries = read_table(spark, data_dir, "driver_entries")
    min_id, max_id = entries.selectExpr(
        "coalesce(min(entry_id), 0)", "coalesce(max(entry_id), 0)"
    ).first()
    batch_bounds = [
        min_id + (max_id - min_id + 1) * i // n_batches for i in range(n_batches + 1)
    ]
    for start_id, end_id in pairwise(batch_bounds):
        store.apply(
            entries.filter(f"entry_id BETWEEN {start_id} AND {end_id - 1}"),
            store.table.next_batch_id(),
        )
    return store.table.read()
