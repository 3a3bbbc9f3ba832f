"""Tests for streaming components: micro-batch replay, incremental race tables, and triggers."""

import pytest

from lapledger.domain import RACE_KEY, RACE_SCHEMA
from lapledger.sources.history import DerivedTable
from lapledger.sources.race_folders import PartitionedRaceTable
from lapledger.streaming.documents import FilePairs
from lapledger.streaming.sources import stream_table, stream_folder
from lapledger.streaming.stops import StopSummaries, StopWindows
from tests.support.checks import (
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    records,
    table,
    watching_writes,
)
from tests.support.tables import make_timestamp, load, write_parquet_file


def test_single_file_table_is_fully_replayed_in_multiple_batches(
    spark, awkward_dir, tmp_path
):
    batches = []
    writer = stream_table(
        spark, awkward_dir, "pit_stops", str(tmp_path)
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(
            [stop["stop_id"] for stop in records(batch_df)]
        )
    )
    writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == sorted(
        stop["stop_id"] for stop in load(awkward_dir, "pit_stops")
    )


def test_late_row_reads_and_rewrites_only_its_race_bucket(spark, tmp_path):
    schema = f"{RACE_SCHEMA}, id int"
    inputs = PartitionedRaceTable(spark, f"{tmp_path}/inputs", schema)
    results = PartitionedRaceTable(
        spark, f"{tmp_path}/results", f"{RACE_SCHEMA}, count bigint"
    )
    counts = DerivedTable(
        inputs, results, lambda df: df.groupBy(RACE_KEY).count(), ["id"]
    )
    counts.add(table(spark, [("gt", 2022, race, race) for race in range(20)], schema))
    files_before = list_data_files(tmp_path, ".")
    files_read = set()

    with watching_writes(lambda df: files_read.update(df.inputFiles())):
        counts.add(
            table(
                spark,
                [("gt", 2022, 1, 1), ("gt", 2022, 1, 99), ("gt", 2022, 1, 99)],
                schema,
            )
        )
    assert_rows_equal(
        results.read(),
        [("gt", 2022, race, 2 if race == 1 else 1) for race in range(20)],
    )
    touched_files = {
        file
        for file in files_before
        if not file.exists() or any(uri.endswith(str(file)) for uri in files_read)
    }
    assert (
        len({file.parent.name for file in touched_files})
        == 1
        < len({file.parent.name for file in files_before})
    )


@pytest.mark.parametrize("kind", [StopSummaries, StopWindows])
def test_stop_streams_use_no_state_store_or_python_udfs(spark, tmp_path, kind):
    write_parquet_file(
        tmp_path / "landing/a.parquet",
        "pit_stops",
        [(1, "gt", 2023, 1, "ann", 1, 1, "22.000", make_timestamp(), make_timestamp())],
    )
    job, plans = kind(spark, f"{tmp_path}/output"), []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        assert not job.run(
            stream_folder(spark, f"{tmp_path}/landing", "pit_stops")
        ).isEmpty()
    assert plans and not any("Arrow" in plan or "Python" in plan for plan in plans)
    assert not list(tmp_path.glob("output/_progress/*/state"))


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = FilePairs(spark, f"{tmp_path}/output", interval="200 milliseconds")
    [query] = job.start(stream_folder(spark, f"{tmp_path}/landing", "data_files"))

    def ingest_file(source, modified_at):
        write_parquet_file(
            tmp_path / "upload",
            "data_files",
            [(f"data/gt/2022/{source}_1_a.csv", modified_at, "")],
        )
        (tmp_path / "upload").rename(tmp_path / f"landing/{source}.parquet")
        query.processAllAvailable()
        return job.read().select("state", "ready_at")

    try:
        assert_rows_equal(
            ingest_file("API", make_timestamp(9)), [("awaiting_wiki", None)]
        )
        assert_rows_equal(
            ingest_file("WIKI", make_timestamp(5)), [("ready", make_timestamp(9))]
        )
    finally:
        query.stop()
