"""Test the side output tables that queries write in addition to their returned rows."""

from lapledger.plans.archive.queries import csv_cells
from lapledger.plans.cleaning.queries import clean_classifications
from lapledger.plans.fetches.queries import current_fetches
from lapledger.plans.timing.queries import response_rejects
from tests.support.checks import assert_rows_equal
from tests.support.expected import get_expected_rows
from tests.support.plain_cleaning import (
    get_base_time,
    get_latest_fetch_by_url,
    group_by,
    race_key,
)
from tests.support.tables import make_timestamp, load, write_data_dir


def test_compacted_logs_contain_latest_fetch_per_url(spark, awkward_dir, tmp_path):
    current_fetches(spark, awkward_dir, str(tmp_path))
    for output_table, log_table, id_column, content_column in [
        ("current_pages", "page_fetches", "fetch_id", "html"),
        ("current_responses", "api_responses", "response_id", "body"),
    ]:
        latest_fetches = get_latest_fetch_by_url(
            load(awkward_dir, log_table), id_column
        ).values()
        expected = [
            {**row, content_column: row[content_column] or ""}.values()
            for row in latest_fetches
        ]
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/{output_table}"), expected)


def test_lines_with_extra_fields_are_quarantined_intact(spark, tmp_path):
    files = [
        ("data/gt/2022/API_1_2022.csv", make_timestamp(), 'a,b\n1,2\n3,4,"5,6"\n7')
    ]
    csv_cells(spark, write_data_dir(tmp_path, data_files=files), str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/long_lines"), [(files[0][0], ["3", "4", "5,6"])]
    )


def test_races_without_a_base_time_are_reported(spark, awkward_dir, tmp_path):
    clean_classifications(spark, awkward_dir, str(tmp_path))
    races = group_by(
        sorted(load(awkward_dir, "result_rows"), key=lambda row: row["row_idx"]),
        race_key,
    )
    races_without_base_time = [
        race for race, rows in races.items() if get_base_time(rows) is None
    ]
    assert races_without_base_time
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/races_without_base_time"),
        races_without_base_time,
    )


def test_quarantine_contains_invalid_response_bodies(spark, awkward_dir, tmp_path):
    response_rejects(spark, awkward_dir, str(tmp_path))
    latest_by_url = get_latest_fetch_by_url(
        load(awkward_dir, "api_responses"), "response_id"
    )
    rejects = get_expected_rows("response_rejects", awkward_dir)
    invalid_responses = [
        latest_by_url[row["url"]] for row in rejects if row["reason"] != "bad_status"
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/response_quarantine")
    assert_rows_equal(
        quarantine_df.filter("reason != 'bad_status'").select(
            "url", "response_id", "body"
        ),
        invalid_responses,
    )
