"""Test reruns into a directory that already contains output. The pages and responses are synthetic."""

import json
import shutil

import pytest

from lapledger.domain import RACE_SCHEMA
from lapledger.plans.archive.queries import merge_sources
from lapledger.plans.crawl import stage as crawl_stage
from lapledger.plans.timing import stage as timing_stage
from lapledger.plans.workflow.full_run import FullRun
from lapledger.plans.workflow.queries import backfill_seasons, export_race_files
from tests.support import one_race
from tests.support.checks import (
    assert_rows_equal,
    list_data_files,
    table,
    to_sorted_tuples,
    watching_writes,
)
from tests.support.tables import (
    make_timestamp,
    load,
    write_data_dir,
    write_parquet_file,
)

OTHER_SERIES = ["kart", "truck", "rally"]
EMPTY_RACES_RESPONSE = json.dumps({"MRData": {"RaceTable": {"Races": []}}})


def write_series_tables(base_dir, series_names, later_pages=(), later_responses=()):
    """Write the synthetic season for each series, plus any later fetches of individual URLs."""
    series_dirs = [
        one_race.write_tables(
            base_dir / name,
            f"https://wiki.example/{name}",
            f"https://api.example/{name}",
        )
        for name in series_names
    ]

    def build_log(table_name, later_fetches):
        rows = [
            tuple(row.values())
            for data_dir in series_dirs
            for row in load(data_dir, table_name)
        ]
        return rows + [
            (99, url, make_timestamp(1), 200, content) for url, content in later_fetches
        ]

    logs = {
        "page_fetches": build_log("page_fetches", later_pages),
        "api_responses": build_log("api_responses", later_responses),
    }
    return write_data_dir(base_dir, number_overrides=one_race.NUMBER_OVERRIDES, **logs)


@pytest.fixture(scope="module")
def first_dir(tmp_path_factory):
    return write_series_tables(tmp_path_factory.mktemp("first"), ["gt", *OTHER_SERIES])


@pytest.fixture(scope="module")
def revised_dir(tmp_path_factory):
    """Write revised input for one series: round 1 loses its stops and its index entry, which renumbers round 3."""
    index = one_race.INDEX_HTML.replace(
        '<tr><th>1<td><a href="2022_Alpha">Report</a>', ""
    )
    pages = [("https://wiki.example/gt/2022_Championship", index)]
    responses = [
        (
            "https://api.example/gt/2022/1/pitstops?limit=100&offset=0",
            EMPTY_RACES_RESPONSE,
        )
    ]
    return write_series_tables(
        tmp_path_factory.mktemp("revised"), ["gt"], pages, responses
    )


def collect_outputs(spark, output_dir, result):
    """Collect each output table of a run as a sorted list of rows, prefixed with their series."""
    tables = {
        **vars(result),
        "classifications": crawl_stage.read_classifications(spark, str(output_dir)),
        "feed": crawl_stage.get_feed_table(spark, str(output_dir)).read().drop("table"),
        "summaries": timing_stage.get_summary_table(spark, str(output_dir)).read(),
    }
    return {
        name: to_sorted_tuples(df.selectExpr("series AS first", "*"))
        for name, df in tables.items()
    }


@pytest.fixture(scope="module")
def first_run(spark, first_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("first_run")
    return output_dir, collect_outputs(
        spark, output_dir, FullRun(spark, first_dir, str(output_dir)).start()
    )


def test_rerun_matches_fresh_run_and_preserves_other_series(
    spark, first_run, revised_dir, tmp_path
):
    rerun_dir = shutil.copytree(first_run[0], tmp_path / "store")
    fresh_dir = tmp_path / "fresh"
    rerun_outputs, fresh_outputs = (
        collect_outputs(spark, path, FullRun(spark, revised_dir, str(path)).start())
        for path in (rerun_dir, fresh_dir)
    )
    for name, original_rows in first_run[1].items():
        assert (
            rerun_outputs[name]
            == fresh_outputs[name] + [row for row in original_rows if row[0] != "gt"]
            != original_rows
        ), name


def test_single_race_rerun_touches_only_its_bucket(
    spark, first_run, revised_dir, tmp_path
):
    output_dir = shutil.copytree(first_run[0], tmp_path / "store")
    bucketed_tables = [
        "classifications",
        "classification_feed",
        "race_pages",
        "stop_summaries",
        "stop_page_rejects",
        "merged",
    ]
    files_before = list_data_files(output_dir, *bucketed_tables)
    files_read = set()
    with watching_writes(lambda df: files_read.update(df.inputFiles())):
        result = FullRun(spark, revised_dir, str(output_dir)).rerun(
            table(spark, [("gt", 2022, 1)] * 2, RACE_SCHEMA), 2
        )

    assert_rows_equal(
        result.merged.select("series", "load_no").distinct(),
        [(name, 1) for name in OTHER_SERIES],
    )
    rejects_df = result.rejects.filter("series = 'gt'").select("round", "reason")
    assert_rows_equal(
        rejects_df,
        [
            (1, "no_link"),
            (1, "empty"),
            (2, "no_link"),
            (2, "not_stored"),
            (3, "bad_status"),
        ],
    )
    [bucket] = {file.parent.name for file in files_before if not file.exists()}
    intermediate_files = [
        name
        for name in files_read
        if "/race_pages/season" in name or "/stop_summaries/season" in name
    ]
    assert intermediate_files and all(bucket in name for name in intermediate_files)
    assert len({file.parent.name for file in files_before}) > 1


def test_backfill_clears_listed_season_and_preserves_rejects_of_other_seasons(
    spark, first_dir, tmp_path
):
    def read_rejects():
        return (
            timing_stage.reject_folders(spark, output_dir)
            .read()
            .select("season", "reason")
        )

    output_dir = f"{tmp_path}/store"
    assert (
        backfill_seasons(spark, first_dir, output_dir, loads=[[2022], [2023]]).count()
        == 12
    )
    assert_rows_equal(read_rejects(), [(2022, "not_stored"), (2022, "bad_status")] * 4)
    assert backfill_seasons(
        spark, write_data_dir(tmp_path), output_dir, loads=[[2022]]
    ).isEmpty()
    assert read_rejects().isEmpty()


def test_exported_race_files_merge_like_full_run_and_are_replaced_on_rerun(
    spark, first_dir, revised_dir, tmp_path
):
    export_race_files(spark, first_dir, str(tmp_path))
    write_parquet_file(
        tmp_path / "number_overrides.parquet",
        "number_overrides",
        one_race.NUMBER_OVERRIDES,
    )
    merged_df = merge_sources(spark, str(tmp_path))
    assert_rows_equal(
        merged_df.filter("series = 'gt'").select(one_race.MERGED_COLUMNS),
        one_race.MERGED_ROWS,
    )

    files_df = export_race_files(spark, revised_dir, str(tmp_path))
    assert_rows_equal(
        files_df.filter("series = 'gt'").select("path"),
        [("data/gt/2022/WIKI_2_2022_Gamma.csv",)],
    )
    assert files_df.filter("series != 'gt'").count() == 3 * len(OTHER_SERIES)
