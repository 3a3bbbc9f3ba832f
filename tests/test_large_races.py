"""Races that are too large for one task must scale by task count, not task size."""

import pytest

from lapledger.catalog import discover_queries
from lapledger.operators.groups import MAX_GROUP_ROWS_SETTING
from lapledger.workspace import ROWS_PER_TASK_SETTING
from tests.support.checks import assert_rows_equal
from tests.support.tables import make_timestamp, sql_rows, write_data_dir


@pytest.fixture
def stage_sizes(spark, request):
    """Yield a function that returns the task counts of the stages the test has run so far."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_task_counts():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return {stage.numTasks for stage in stages if stage}

    context.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_task_counts
    context.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("n_listed", [1, 0], ids=["listed", "too_many_to_list"])
@pytest.mark.parametrize("name", ["stop_sequence_checks", "first_stops_per_race"])
def test_task_count_scales_with_hot_race_size(
    spark, tmp_path, monkeypatch, stage_sizes, name, n_listed
):
    monkeypatch.setattr("lapledger.operators.groups.MAX_LISTED_GROUPS", n_listed)
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 10)
    session.conf.set(MAX_GROUP_ROWS_SETTING, 50)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    for n_stops in (100, 200):
        stops = [
            (
                stop,
                "gt",
                2023,
                1,
                f"d{stop % 7}",
                stop,
                1,
                "22.000",
                make_timestamp(-stop),
                make_timestamp(),
            )
            for stop in range(n_stops)
        ]
        data_dir = write_data_dir(tmp_path / str(n_stops), pit_stops=stops)
        assert_rows_equal(
            discover_queries()[name](session, data_dir), sql_rows(data_dir, name)
        )
        assert n_stops // 10 in stage_sizes()
