"""Tests for the command-line interface. All files and URLs are synthetic."""

import pytest

from lapledger.catalog import discover_queries
from lapledger.cli import main, season_list
from tests.support import one_race
from tests.support.checks import assert_rows_equal, read_output_lines


def test_season_list_parses_years_and_ranges():
    assert season_list("2020,2012-2014,2013") == [2012, 2013, 2014, 2020]


@pytest.mark.parametrize("text", ["", "last", "2020-", "2021-2019"])
def test_rejects_invalid_seasons(text):
    with pytest.raises(SystemExit):
        main(["run", "data", "output", "--stop-seasons", text])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())


def test_run_supports_custom_source_urls(spark, tmp_path, capsys):
    data_dir = one_race.write_tables(
        tmp_path, wiki="https://gt.example/wiki", api="https://timing.example/v2/gt"
    )
    site_args = "--wiki-root https://gt.example/wiki --wiki-series gt --api-root https://timing.example/v2"
    main(
        [
            "run",
            data_dir,
            f"{tmp_path}/output",
            "--stop-seasons",
            "2021-2022",
            *site_args.split(),
        ]
    )
    assert (
        capsys.readouterr().out
        == "merged: 3 rows\nunpaired_races: 1 rows\nrejects: 3 rows\n"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/merged").select(one_race.MERGED_COLUMNS),
        one_race.MERGED_ROWS,
    )

    main(
        [
            "run",
            data_dir,
            f"{tmp_path}/output",
            "--race",
            "gt/2022/1",
            "--load-no",
            "7",
            *site_args.split(),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/merged").select("load_no"), [(7,)] * 3
    )


def test_query_writes_outputs_and_result_rows(spark, tmp_path):
    main(
        [
            "query",
            "driver_dimension",
            one_race.write_tables(tmp_path),
            f"{tmp_path}/output",
        ]
    )
    expected = [
        ("gt", driver, int(number))
        for driver, number in one_race.DRIVER_NUMBERS.items()
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/results/driver_dimension"), expected
    )
    assert read_output_lines(tmp_path / "output/drivers")


def test_merge_folder_merges_csv_files(spark, tmp_path):
    contents = {
        "data/2022/API_1_2022.csv": "DriverId,NPitstops,MedianPitStopDuration,DriverNumber\nann,2,42.0,33.0\n",
        "data/2022/WIKI_1_2022_Alpha.csv": "\ufeffNo.,Pos.,Laps,Time/Retired,Pts.\r\n1,1,58,1:25:27.325,25\r\n",
        "data/2012/WIKI_1_2012_Alpha.csv": "Pos.\n",
        "rules.csv": "rule_id,series,driver_id,from_season,driver_number,remark\n1,gt,ann,2022,1,\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())

    output_dir = tmp_path / "output"
    main(
        [
            "merge-folder",
            f"{tmp_path}/data",
            str(output_dir),
            "--series",
            "gt",
            "--overrides",
            f"{tmp_path}/rules.csv",
        ]
    )
    assert read_output_lines(output_dir / "merged_csv")[1:] == [
        "ann,2,42.0,1,1,,,58,5127.325,,25.00,,2022,1,gt"
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/unpaired_files"),
        [("gt", 2012, 1, "WIKI", "WIKI_1_2012_Alpha.csv")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/file_quarantine").select("reason"),
        [("no_records",)],
    )


def test_merge_folder_exits_with_error_when_folder_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no data folder"):
        main(["merge-folder", f"{tmp_path}/data", f"{tmp_path}/output"])
