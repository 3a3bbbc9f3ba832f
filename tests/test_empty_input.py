"""Tests that jobs which compute statistics, write output, iterate or fit models handle empty input tables."""

import pytest

from lapledger.catalog import discover_queries
from tests.support.checks import run_jobs_concurrently
from tests.support.tables import write_data_dir

JOBS = [
    "merge_all_intakes",
    "run_control_totals",
    "rerun_chosen_races",
    "export_race_files",
    "merge_sources_legacy_export",
    "backfill_seasons",
    "refresh_changed_races",
    "upsert_driver_numbers",
    "classification_feed",
    "crawl_depth",
    "merged_csv_export",
    "teammate_components",
    "driver_pagerank",
    "approx_distinct_drivers",
    "frequent_statuses",
    "predict_points_finish",
    "impute_stop_durations",
    "strategy_clusters",
    "classify_file_columns",
    "stream_file_pairs",
    "stream_merge_feeds",
]


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    empty_dir = write_data_dir(tmp_path_factory.mktemp("empty"))
    yield from run_jobs_concurrently(
        request, lambda name: discover_queries()[name](spark, empty_dir).toArrow()
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_produces_empty_output(result_of, name):
    assert result_of(name=name).num_rows == 0
