"""Tests for the multi-stage pipeline: outputs, failure recovery and incremental table updates."""

import json

import pytest

from lapledger.plans.timing import stage as timing_stage
from lapledger.plans.workflow.full_run import FullRun
from lapledger.plans.workflow.queries import (
    refresh_changed_races,
    upsert_driver_numbers,
)
from lapledger.plans.workflow.updates import DriverRegisterStore
from lapledger.sources.tables import read_table
from tests.support import one_race
from tests.support.checks import assert_rows_equal, list_data_files, read_output_lines
from tests.support.expected import get_expected_rows
from tests.support.tables import load


@pytest.fixture(scope="module")
def race_dir(tmp_path_factory):
    return one_race.write_tables(tmp_path_factory.mktemp("one_race"))


def test_failed_run_resumes_without_rerunning_finished_stages(
    spark, race_dir, tmp_path, monkeypatch
):
    original_run_stop_stage = timing_stage.run_stop_stage

    def fail_after_write(*args, **kwargs):
        original_run_stop_stage(*args, **kwargs)
        raise OSError("lost the cluster")

    run = FullRun(spark, race_dir, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(timing_stage, "run_stop_stage", fail_after_write)
        run.start()
    assert [
        run.is_finished(stage) for stage in ("pages", "drivers", "stops", "merge")
    ] == [True, True, False, False]
    finished_stage_files = list_data_files(tmp_path, "classifications", "drivers")
    failed_stage_files = list_data_files(tmp_path, "stop_summaries")

    result = run.resume()
    assert finished_stage_files == list_data_files(
        tmp_path, "classifications", "drivers"
    )
    assert failed_stage_files and not failed_stage_files & list_data_files(
        tmp_path, "stop_summaries"
    )
    assert_rows_equal(
        result.merged.select(one_race.MERGED_COLUMNS), one_race.MERGED_ROWS
    )

    all_files = list_data_files(tmp_path, ".")
    run.resume()
    assert all_files == list_data_files(tmp_path, ".")
    other_seasons_run = FullRun(spark, race_dir, str(tmp_path), stop_seasons=[2024])
    assert other_seasons_run.is_finished("pages") and not other_seasons_run.is_finished(
        "stops"
    )


def test_run_writes_all_outputs(spark, race_dir, tmp_path):
    result = FullRun(spark, race_dir, str(tmp_path), extra_headers=["Tyres"]).start()
    assert_rows_equal(result.unpaired_races, [("gt", 2022, 3, "WIKI")])
    rejects_df = result.rejects.select("stage", "round", "reason")
    assert_rows_equal(
        rejects_df,
        [
            ("pages", 2, "no_link"),
            ("stops", 2, "not_stored"),
            ("stops", 3, "bad_status"),
        ],
    )
    assert read_output_lines(tmp_path / "merged_csv") == [
        "DriverId,NPitstops,MedianPitStopDuration,DriverNumber,Position,Driver,Constructor,Laps,Time/Retired,Grid,"
        "Points,Tyres,OtherCells,Season,RaceNumber,Series",
        "ann,2,42.0,1,1,Ann,,58,5127.325,,26.00,Soft,,2022,1,gt",
        "bo,2,23.5,16,2,Bo,,58,5148.211,,18.00,,,2022,1,gt",
        "cy,1,24.0,44,3,Cy,,57,5148.211,,7.50,Hard,,2022,1,gt",
    ]
    assert read_output_lines(tmp_path / "drivers")[:2] == [
        "Series,DriverId,DriverNumber",
        "gt,ann,33",
    ]
    feed_by_race = {
        item["race"]: item
        for item in map(json.loads, read_output_lines(tmp_path / "classification_feed"))
    }
    assert [record["Pos."] for record in feed_by_race["2022_Alpha"]["table"]] == [
        "1",
        "2",
        "3 2",
        "Ret",
    ]
    assert list_data_files(tmp_path, "classifications/season=2022") and list_data_files(
        tmp_path, "stop_summaries/season=2022"
    )


def test_stop_stage_requires_driver_table(spark, race_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="drivers"):
        timing_stage.run_stop_stage(
            read_table(spark, race_dir, "api_responses"), str(tmp_path)
        )


def test_refresh_changed_races_is_idempotent(spark, awkward_dir, tmp_path):
    refresh_changed_races(spark, awkward_dir, str(tmp_path))
    current_rows = [
        row[:-1]
        for row in get_expected_rows("refresh_changed_races", awkward_dir)
        if row[-1] != "deleted"
    ]
    assert_rows_equal(
        refresh_changed_races(spark, awkward_dir, str(tmp_path)),
        [(*row, "unchanged") for row in current_rows],
    )


def test_upsert_driver_numbers_is_idempotent_across_batch_counts(
    spark, awkward_dir, tmp_path
):
    upsert_driver_numbers(spark, awkward_dir, str(tmp_path))
    replayed_df = upsert_driver_numbers(spark, awkward_dir, str(tmp_path), n_batches=2)
    assert_rows_equal(
        replayed_df, get_expected_rows("upsert_driver_numbers", awkward_dir)
    )
    null_driver_entries = [
        entry
        for entry in load(awkward_dir, "driver_entries")
        if entry["driver_id"] is None
    ]
    assert_rows_equal(
        DriverRegisterStore(spark, str(tmp_path)).set_aside.read(), null_driver_entries
    )
