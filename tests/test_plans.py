"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from lapledger.catalog import discover_queries
from lapledger.operators import joins
from lapledger.plans.analysis import ratings
from lapledger.plans.crawl.links import crawl
from lapledger.plans.feeds.merge import Feeds, merged
from lapledger.sources.tables import read_table
from lapledger.workspace import session_settings
from tests.support.checks import get_physical_plan, watching_writes


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(discover_queries()[name](spark, sample_dir))


def get_scanned_columns(plan):
    return {
        name
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scan)
    }


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("clean_result_cells", 0),
        ("html_records", 1),
        ("flatten_pit_stops", 1),
        ("union_result_files", 1),
        ("clean_classifications", 1),
        ("season_standings", 1),
        ("stop_outliers", 1),
        ("pit_lane_traffic", 1),
    ],
)
def test_unskewed_groups_are_shuffled_at_most_once(plan_of, name, n_shuffles):
    assert plan_of(name).count("Exchange ") == n_shuffles


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("file_catalog", {"path"}),
        ("unmatched_files", {"path"}),
        ("classify_finish", {"result_id", "time_retired"}),
        ("approx_stop_quantiles", {"stop_id", "season", "duration"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == columns


def test_pages_are_filtered_before_shuffle_and_parsed_once_after(plan_of):
    after_shuffle, before_shuffle = plan_of("html_records").split("Exchange ")
    assert (
        re.search("WindowGroupLimit .* Partial", before_shuffle)
        and "EqualNullSafe(status,200)" in before_shuffle
    )
    assert (
        before_shuffle.count("ArrowEvalPython"),
        after_shuffle.count("ArrowEvalPython"),
    ) == (0, 1)


def test_merge_scans_each_table_once_and_broadcasts_neither_feed(spark, sample_dir):
    plan = get_physical_plan(merged(Feeds.read(spark, sample_dir)))
    assert plan.count("FileScan") == 4
    assert re.search(
        r"SortMergeJoin \[series#\d+, season#\d+, round#\d+, driver_number#\d+\]", plan
    )


def get_plans_without_broadcasts(spark, job):
    """Return the physical plans of each write in ``job`` and of its result, with auto-broadcast disabled."""
    plans = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with watching_writes(lambda df: plans.append(get_physical_plan(df))):
            result_df = job()
        return [*plans, get_physical_plan(result_df)]


@pytest.mark.parametrize("rate", [ratings.rank_by_wins, ratings.pit_factors])
def test_rating_iteration_shuffles_once_after_cache_scan(spark, awkward_dir, rate):
    entries_df = (
        read_table(spark, awkward_dir, "pit_stops")
        .filter("driver_id IS NOT NULL")
        .selectExpr("*", "lap AS place")
    )
    exchange_counts = []

    def count_exchanges_above_cache(node, n_exchanges):
        if node.nodeName().startswith("InMemoryTableScan"):
            exchange_counts.append(n_exchanges)
        for index in range(node.children().size()):
            count_exchanges_above_cache(
                node.children().apply(index),
                n_exchanges + (node.nodeName() == "Exchange"),
            )

    def record_exchanges(df):
        if "InMemoryTableScan" in get_physical_plan(df):
            count_exchanges_above_cache(
                df._jdf.queryExecution().executedPlan().executedPlan(), 0
            )

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), watching_writes(record_exchanges):
        rate(entries_df, iterations=2)
    # The only shuffle in each iteration moves the per-driver partial sums from each block.
    assert exchange_counts == [1, 1]


def test_link_arrays_are_not_propagated_between_crawl_levels(spark, awkward_dir):
    plans = get_plans_without_broadcasts(
        spark, lambda: discover_queries()["crawl_depth"](spark, awkward_dir)
    )
    levels = [plan.split("InMemoryRelation")[0] for plan in plans[1:-1]]
    assert levels and all(
        "InMemoryTableScan" in level and "targets" not in level for level in levels
    )


def test_standings_avoid_season_level_join_keys(spark, awkward_dir):
    plans = get_plans_without_broadcasts(
        spark, lambda: discover_queries()["standings_progression"](spark, awkward_dir)
    )
    join_keys = [
        re.findall(r"(\w+)#", key)
        for plan in plans
        for key in re.findall(r"Join \[(.*?)\]", plan)
    ]
    assert join_keys and ["series", "season"] not in join_keys


def test_single_season_crawl_prefilters_pages_unless_over_key_limit(
    spark, mixed_dir, monkeypatch
):
    fetches_df = read_table(spark, mixed_dir, "page_fetches")
    results = []

    def crawl_season():
        reports_df = crawl(fetches_df, [2022]).reports
        results.append(reports_df.orderBy("url").collect())
        return reports_df

    filtered_plan = get_plans_without_broadcasts(spark, crawl_season)[-2]
    monkeypatch.setattr(joins, "MAX_PREFILTER_KEYS", 1)
    unfiltered_plan = get_plans_without_broadcasts(spark, crawl_season)[-2]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi",
        filtered_plan.split("Exchange hashpartitioning")[-1],
    )
    assert "Broadcast" not in unfiltered_plan
    assert results[0] and results[0] == results[1]


def test_pit_factors_deduplicates_and_aggregates_stops_in_one_shuffle(
    spark, awkward_dir
):
    stops_df = read_table(spark, awkward_dir, "pit_stops")
    totals_plan, *_ = get_plans_without_broadcasts(
        spark, lambda: ratings.pit_factors(stops_df, iterations=0)
    )
    assert totals_plan.count("Exchange ") == 1
