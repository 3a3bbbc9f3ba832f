"""Use small size limits to exercise code paths that the sample data never reaches."""

import csv
import json

from lapledger.plans.analysis.standings import compute_standings_by_round
from lapledger.plans.archive.queries import merged_csv_export
from lapledger.plans.cleaning.results import with_typed_cells
from lapledger.sources.tables import read_table
from tests.support.checks import assert_rows_equal, read_output_lines
from tests.support.tables import make_timestamp, sql_rows, write_data_dir


def test_standings_accumulate_across_blocks(spark, awkward_dir):
    typed_df = with_typed_cells(read_table(spark, awkward_dir, "result_rows"))
    assert_rows_equal(
        compute_standings_by_round(typed_df, rounds_per_block=2),
        sql_rows(awkward_dir, "standings_progression"),
    )


def test_export_keeps_requested_columns_regardless_of_unknown_headers(spark, tmp_path):
    notes = [f"Note {number}" for number in range(150)]
    page = (
        f"No.,Tyres,Season,Tyres,{','.join(notes)}\n1,Soft,Wet,Worn{',x' * 150}\n2,Hard"
    )
    summary = "DriverId,DriverNumber\nann,1\nbo,2"
    files = [
        ("data/gt/2022/API_1_a.csv", make_timestamp(), summary),
        ("data/gt/2022/WIKI_1_a.csv", make_timestamp(), page),
    ]
    merged_csv_export(
        spark,
        write_data_dir(tmp_path, data_files=files),
        str(tmp_path),
        ["Fuel", "Tyres"],
    )

    ann, bo = csv.DictReader(dict.fromkeys(read_output_lines(tmp_path / "merged_csv")))
    assert list(ann)[10:] == [
        "Points",
        "Fuel",
        "Tyres",
        "OtherCells",
        "Season",
        "RaceNumber",
        "Series",
    ]
    assert (
        ann["Tyres"],
        ann["Fuel"],
        ann["Season"],
        bo["Tyres"],
        bo["OtherCells"],
    ) == ("Soft", "", "2022", "Hard", "")
    other_cells = [
        ("Season", "Wet"),
        ("Tyres", "Worn"),
        *((note, "x") for note in notes),
    ]
    assert [
        tuple(cell.values()) for cell in json.loads(ann["OtherCells"])
    ] == other_cells
