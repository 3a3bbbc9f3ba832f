"""Tests that results do not depend on which skewed groups are split or on whether joins are broadcast."""

from types import SimpleNamespace

import pytest

from lapledger.catalog import discover_queries
from lapledger.operators.groups import MAX_GROUP_ROWS_SETTING, split_by_size
from tests.support.checks import assert_rows_equal, run_jobs_concurrently
from tests.support.expected import get_expected_rows

# Row limit for each query that splits skewed groups, chosen so that some groups exceed it and others do not.
GROUP_LIMITS = {
    "page_revision_changes": 2,
    "fetch_health": 2,
    "driver_number_history": 3,
    "compat_differences": 8,
    "merge_feeds": 12,
    "unmatched_cars": 18,
    "classification_checks": 8,
    "stop_sequence_checks": 30,
    "first_stops_per_race": 30,
    "season_standings": 30,
    "standings_progression": 9,
    "pit_time_correlation": 3,
    "order_without_stops": 1,
    "team_pit_ranking": 8,
    "points_streaks": 4,
    "driver_form": 4,
    "driver_pagerank": 3,
    "driver_pit_factors": 8,
    "stop_outliers": 30,
    "pit_lane_traffic": 30,
    "stream_pit_waves": 30,
}


@pytest.fixture(scope="module")
def result_of(request, spark, awkward_dir):
    sessions_with_split = set()

    def spy_on_split(rows, key):
        parts = split_by_size(rows, key)
        if len(parts) == 2:
            sessions_with_split.add(rows.sparkSession)
        return parts

    def run_query(name):
        session = spark.newSession()
        session.conf.set(MAX_GROUP_ROWS_SETTING, GROUP_LIMITS[name])
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        rows = discover_queries()[name](session, awkward_dir).toArrow()
        return SimpleNamespace(
            rows=rows, had_small_and_hot_groups=session in sessions_with_split
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("lapledger.operators.groups.split_by_size", spy_on_split)
        patch.setattr("lapledger.plans.analysis.ratings.split_by_size", spy_on_split)
        yield from run_jobs_concurrently(request, run_query)


@pytest.mark.parametrize("name", GROUP_LIMITS)
def test_splitting_skewed_groups_preserves_results(result_of, awkward_dir, name):
    result = result_of(name=name)
    assert result.had_small_and_hot_groups
    assert_rows_equal(result.rows, get_expected_rows(name, awkward_dir))
