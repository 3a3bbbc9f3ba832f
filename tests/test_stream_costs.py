"""A micro-batch must not rewrite stored input or shuffle rows of unaffected races."""

import pytest

from lapledger.catalog import discover_queries
from lapledger.domain import RACE_KEY, RACE_SCHEMA
from lapledger.sources import race_folders
from lapledger.sources.history import DerivedTable
from lapledger.sources.race_folders import PartitionedRaceTable
from lapledger.workspace import (
    ROWS_PER_TASK_SETTING,
    session_settings,
    get_shuffle_partitions,
    tasks_sized_for,
)
from tests.support.checks import (
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    table,
    watching_writes,
)
from tests.support.tables import make_timestamp, write_parquet_file

# (streaming query name, table that stores its input, stop count column)
STREAMS = [
    ("stream_merge_feeds", "feed_rows", "n_pitstops"),
    ("stream_stop_summary", "driver_stops", "n_pitstops"),
    ("stream_pit_waves", "timed_stops", "n_stops"),
    ("stream_stop_windows", "windowed_stops", "n_stops"),
]


def stops(*ids):
    return [
        (
            stop_id,
            "gt",
            2023,
            1,
            "ann",
            stop_id,
            1,
            "22.000",
            make_timestamp(stop_id),
            make_timestamp(stop_id),
        )
        for stop_id in ids
    ]


@pytest.mark.parametrize(("name", "inputs", "count"), STREAMS)
def test_late_stops_are_appended_and_duplicates_counted_once(
    spark, tmp_path, name, inputs, count
):
    data_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    result_row = (
        1,
        "gt",
        2023,
        1,
        0,
        "1",
        "7",
        "Ann",
        "Red",
        "50",
        "1:30:00.000",
        "1",
        "25",
        make_timestamp(),
    )
    write_parquet_file(
        data_dir / "driver_entries.parquet",
        "driver_entries",
        [(1, "gt", "ann", "7", "Ann", "Ash", make_timestamp())],
    )
    write_parquet_file(data_dir / "number_overrides.parquet", "number_overrides", [])

    def ingest_and_get_counts(file_stem, rows):
        write_parquet_file(
            data_dir / f"pit_stops.parquet/{file_stem}.parquet", "pit_stops", rows
        )
        write_parquet_file(
            data_dir / f"result_rows.parquet/{file_stem}.parquet",
            "result_rows",
            [result_row],
        )
        return [
            row[count]
            for row in discover_queries()[name](
                spark, str(data_dir), str(output_dir)
            ).collect()
        ]

    initial_counts = ingest_and_get_counts("first", stops(1, 2, 3, 4, 5))
    files_before = list_data_files(output_dir, inputs)
    assert set(initial_counts) == {5}
    assert ingest_and_get_counts("late", stops(1, 6)) == [6] * len(initial_counts)
    assert files_before and files_before < list_data_files(output_dir, inputs)


def make_counts_table(spark, base_dir):
    inputs = PartitionedRaceTable(
        spark, f"{base_dir}/inputs", f"{RACE_SCHEMA}, id int", bucketed=False
    )
    results = PartitionedRaceTable(
        spark, f"{base_dir}/results", f"{RACE_SCHEMA}, count bigint", bucketed=False
    )
    return DerivedTable(
        inputs, results, lambda df: df.distinct().groupBy(RACE_KEY).count()
    )


def test_unaffected_race_results_are_copied_without_shuffle(spark, tmp_path):
    counts_table = make_counts_table(spark, tmp_path)
    plans = []
    counts_table.add(table(spark, [("gt", 2022, 1, 1)], counts_table.inputs.schema))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with watching_writes(lambda df: plans.append(get_physical_plan(df))):
            counts_table.add(
                table(spark, [("gt", 2022, 2, 2)], counts_table.inputs.schema)
            )
    staging_plan, overwrite_plan = plans[-2:]
    assert "SortMergeJoin" not in staging_plan and "Exchange" not in overwrite_plan
    assert_rows_equal(
        counts_table.results.read(), [("gt", 2022, 1, 1), ("gt", 2022, 2, 1)]
    )


def test_compacts_small_files_and_joins_races_over_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(race_folders, "MAX_SMALL_FILES", 1)
    monkeypatch.setattr(race_folders, "MAX_BROADCAST_RACES", 0)
    counts_table = make_counts_table(spark, tmp_path)
    for row_id in range(4):
        counts_table.add(
            table(spark, [("gt", 2022, row_id % 3, row_id)], counts_table.inputs.schema)
        )
    assert (
        len(list_data_files(tmp_path, "inputs")) <= 2
        and len(list_data_files(tmp_path, "results")) <= 2
    )
    assert_rows_equal(
        counts_table.results.read(),
        [("gt", 2022, 0, 2), ("gt", 2022, 1, 1), ("gt", 2022, 2, 1)],
    )


def test_task_sizing_contexts_increase_partitions_and_exit_in_any_order(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 10)
    default_partitions = get_shuffle_partitions(session)
    first = tasks_sized_for(session, 500)
    second = tasks_sized_for(session, 900)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert get_shuffle_partitions(session) == 90
    second.__exit__(None, None, None)
    assert get_shuffle_partitions(session) == default_partitions
