"""Tests for the pit stop stage using two-column CSV files as the driver lookup. The files are synthetic."""

from lapledger.plans.timing.driver_files import (
    MISSING_FILES_TABLE,
    summarize_with_driver_files,
)
from lapledger.sources.tables import read_table
from tests.support import one_race
from tests.support.checks import assert_rows_equal, list_data_files, table


def test_reads_driver_numbers_only_from_files_and_reports_missing_file(spark, tmp_path):
    gt_df, kart_df = (
        read_table(
            spark,
            one_race.write_tables(
                tmp_path / series, api=f"https://api.example/{series}"
            ),
            "api_responses",
        )
        for series in ("gt", "kart")
    )
    content = (
        "\ufeffDriverNumber,DriverId\r\n5,ann\r\n07,ann\r\nTBA,bo\r\n9,\r\n44.0,Cy\r\n"
    )
    paths = ["data/gt/drivers.csv", "kart/old_drivers.csv"]
    files_df = table(
        spark, [(path, content) for path in paths], "path string, content string"
    )
    summaries_df = summarize_with_driver_files(
        gt_df.union(kart_df), files_df, str(tmp_path)
    )
    expected = [
        ("gt", "ann", 2, 7, True),
        ("gt", "bo", 2, None, True),
        ("gt", "cy", 1, None, False),
    ]
    assert_rows_equal(
        summaries_df.select(
            "series", "driver_id", "n_pitstops", "driver_number", "listed"
        ),
        expected,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/{MISSING_FILES_TABLE}"), [("kart",)]
    )
    assert list_data_files(tmp_path, "stop_summaries/season=2022")
