"""Larger inputs must increase the number of tasks and batches, not their size."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from lapledger.catalog import discover_queries
from lapledger.functions.markup import html_tables
from lapledger.plans.crawl import tables
from lapledger.workspace import ROWS_PER_TASK_SETTING
from tests.support.checks import get_physical_plan
from tests.support.tables import make_timestamp, write_data_dir

PER_RACE_QUERIES = [
    "pit_lane_traffic",
    "stop_sequence_checks",
    "first_stops_per_race",
]
HTML_PARSING_QUERIES = [
    "html_records",
    "merge_all_intakes",
    "rerun_chosen_races",
    "export_race_files",
    "extract_classifications",
    "run_rejects",
]


@pytest.mark.parametrize("name", PER_RACE_QUERIES)
def test_task_count_scales_with_stop_count(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 10)
    for n_races in (100, 300):
        stops = [
            (
                race,
                "gt",
                2023,
                race,
                "ann",
                2,
                1,
                "22.000",
                make_timestamp(),
                make_timestamp(),
            )
            for race in range(n_races)
        ]
        result_df = discover_queries()[name](
            session, write_data_dir(tmp_path / str(n_races), pit_stops=stops)
        )
        assert (result_df.rdd.getNumPartitions(), result_df.count()) == (
            n_races // 10,
            n_races,
        )


def test_first_stops_are_counted_and_ranked_in_one_sort(spark, tmp_path):
    stops = [
        (
            stop,
            "gt",
            2023,
            1,
            "ann",
            stop,
            1,
            "22.000",
            make_timestamp(-stop),
            make_timestamp(),
        )
        for stop in (1, 2, 2)
    ]
    result_df = discover_queries()["first_stops_per_race"](
        spark, write_data_dir(tmp_path, pit_stops=stops)
    )
    assert sorted((row.stop_id, row.stop_rank) for row in result_df.collect()) == [
        (1, 2),
        (2, 1),
    ]
    # The other sort is for deduplication.
    assert get_physical_plan(result_df).count(" Sort [") == 2


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory):
    """Write synthetic season index pages of about 500 KB each."""
    html = f"<table class=wikitable></table>{' ' * 500_000}"
    urls = (
        f"https://wiki.example/cup{number}/2022_Championship" for number in range(24)
    )
    pages = [
        (fetch_id, url, make_timestamp(), 200, html)
        for fetch_id, url in enumerate(urls)
    ]
    return write_data_dir(tmp_path_factory.mktemp("long_pages"), page_fetches=pages)


@pytest.mark.parametrize("name", HTML_PARSING_QUERIES)
def test_html_udf_batch_size_is_bounded(
    spark, long_pages_dir, tmp_path, monkeypatch, name
):
    @arrow_udf("string")
    def record_batch_size(pages: pa.Array) -> pa.Array:
        (tmp_path / str(pages.nbytes)).touch()
        return pages

    monkeypatch.setattr(
        tables, "html_tables", lambda html: html_tables(record_batch_size(html))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    discover_queries()[name](session, long_pages_dir).collect()
    assert (
        500_000
        < max(int(marker_file.name) for marker_file in tmp_path.iterdir())
        < 5_000_000
    )
