"""Run each streaming entry point three times on one output directory, adding files of shuffled rows before each run.

Before the final run, the latest checkpoint commit is deleted to force a batch replay.
"""

from random import Random
from types import SimpleNamespace

import pytest

from lapledger.catalog import discover_queries
from lapledger.streaming.documents import ResponseStops
from tests.support.checks import assert_rows_equal, records, run_jobs_concurrently
from tests.support.expected import get_expected_rows
from tests.support.tables import load, write_data_dir, write_parquet_file

JOBS = {
    "stream_stop_summary": ["pit_stops"],
    "stream_stop_windows": ["pit_stops"],
    "stream_pit_waves": ["pit_stops"],
    "stream_response_ingest": ["api_responses"],
    "stream_page_classifications": ["page_fetches"],
    "stream_file_pairs": ["data_files"],
    "stream_merge_feeds": ["pit_stops", "result_rows"],
}
N_FILES = 3


def load_shuffled_rows(data_dir, table_name):
    rows = [tuple(row.values()) for row in load(data_dir, table_name)]
    Random(1).shuffle(rows)
    return rows


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash after a batch is written, forcing a replay."""
    commit_dirs = list(output_dir.glob("_progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        max(commit_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)).unlink()


@pytest.fixture(scope="module")
def restarted(request, spark, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    static_tables = {
        table: load_shuffled_rows(awkward_dir, table)
        for table in ("driver_entries", "number_overrides")
    }

    def run_with_restarts(name):
        data_dir = base_dir / name / "input"
        output_dir = base_dir / name / "output"
        runs = []
        for table, rows in static_tables.items():
            write_parquet_file(data_dir / f"{table}.parquet", table, rows)
        streamed_tables = {table: [] for table in JOBS[name]}
        for file_index in range(N_FILES):
            for table, accumulated_rows in streamed_tables.items():
                rows = load_shuffled_rows(awkward_dir, table)[file_index::N_FILES]
                write_parquet_file(
                    data_dir / f"{table}.parquet/{file_index}.parquet", table, rows
                )
                accumulated_rows += rows
            if file_index == N_FILES - 1:
                delete_last_commits(output_dir)
            result = discover_queries()[name](
                spark, str(data_dir), str(output_dir)
            ).toArrow()
            runs.append(
                (
                    result,
                    write_data_dir(
                        base_dir / name / f"as-of-{file_index}",
                        **static_tables,
                        **streamed_tables,
                    ),
                )
            )
        return SimpleNamespace(runs=runs, output_dir=str(output_dir))

    yield from run_jobs_concurrently(request, run_with_restarts)


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(restarted, name):
    for result, snapshot_dir in restarted(name=name).runs:
        assert_rows_equal(result, get_expected_rows(name, snapshot_dir))


def is_late(stop):
    return (
        stop["stopped_at"] is None
        or (stop["received_at"] - stop["stopped_at"]).total_seconds() > 3600
    )


@pytest.mark.parametrize("name", ["stream_stop_summary", "stream_stop_windows"])
def test_rejected_stops_are_quarantined_once(spark, restarted, awkward_dir, name):
    quarantine_table, should_quarantine = {
        "stream_stop_summary": (
            "stops_without_driver",
            lambda stop: stop["driver_id"] is None,
        ),
        "stream_stop_windows": ("late_stops", is_late),
    }[name]
    quarantined_df = spark.read.parquet(
        f"{restarted(name=name).output_dir}/{quarantine_table}"
    )
    assert_rows_equal(
        quarantined_df, filter(should_quarantine, load(awkward_dir, "pit_stops"))
    )


@pytest.mark.parametrize("name", ["stream_response_ingest"])
def test_bad_responses_are_quarantined_once(spark, restarted, awkward_dir, name):
    quarantined = records(
        ResponseStops(spark, restarted(name=name).output_dir).quarantine.read()
    )
    quarantined_ids = [row["response_id"] for row in quarantined]
    expected_rejects = [
        row
        for row in get_expected_rows("response_rejects", awkward_dir)
        if row["kind"] == "stops"
    ]
    assert len(quarantined_ids) == len(set(quarantined_ids))
    assert {(row["url"], row["reason"]) for row in expected_rejects} <= {
        (row["url"], row["reason"]) for row in quarantined
    }
    assert not set(quarantined_ids) & {
        stop["response_id"] for stop in get_expected_rows(name, awkward_dir)
    }
