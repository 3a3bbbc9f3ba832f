"""Test the legacy export against hand-computed output lines, using synthetic input files."""

from lapledger.plans.archive.queries import merge_sources_legacy_export
from tests.support.checks import assert_rows_equal, read_output_lines
from tests.support.one_race import NUMBER_OVERRIDES
from tests.support.tables import make_timestamp, write_data_dir

SUMMARY_HEADER = "DriverId,NPitstops,MedianPitStopDuration,DriverNumber"
RESULT_HEADER = "Pos.,No.,Driver,Constructor,Laps,Time/Retired,Grid,Points"
INPUT_FILES = {
    "gt/2022/API_2_2022.csv": [
        SUMMARY_HEADER,
        "ann,2,42,33.0",
        "bo,2,23.50,16",
        "cy,1,,44",
        "dee,1,20,",
        "eli,3,21,16",
    ],
    "gt/2022/WIKI_2_Alpha.csv": [
        "Pos.,No.,Driver,Constructor,Laps 1,Time/Retired,Grid,Start,Points",
        "1,1,Ann,Red,200,1:25:27.325,2,2,25",
        '2,16,Bo,"Blue, Inc",58,+5.778,1,1,18',
        "3 2,44,Cy,Red,57,Collapsed wing,3,3,",
        ",,Dee,n/a,9,+1 Lap,4,4,",
    ],
    "gt/2022/API_10_2022.csv": [SUMMARY_HEADER, "bo,1,22.1,16"],
    "gt/2022/WIKI_10_Omega.csv": [
        f"Stops,{RESULT_HEADER}",
        "2,1,16,Bo,Blue,30,25:27.325,07,26 1",
    ],
    "kart/2022/API_1_2022.csv": [SUMMARY_HEADER, "ann,1,9.5,7"],
    "kart/2022/WIKI_1_Hall.csv": [
        "No.,Pos.,Driver,Laps,Grid,Time/Retired,Points,Driver,",
        "7,1,Ann,,PL,3:27.071,12.5,B,4",
    ],
}
EXPECTED_LINES = {
    "gt": [
        f"{SUMMARY_HEADER},Position,Driver,Constructor,Laps,Time/Retired,Grid,Points,Season,RaceNumber,Stops",
        "ann,2,42.0,1.0,1,Ann,Red,-56,5127.325,2,250,2022,2,",
        f'bo,2,23.5,16.0,2,Bo,"Blue, Inc",58,{5127.325 + 5.7},1,180,2022,2,',
        f'eli,3,21.0,16.0,2,Bo,"Blue, Inc",58,{5127.325 + 5.7},1,180,2022,2,',
        f"cy,1,,44.0,3,Cy,Red,57,{5127.325 + 5.7},3,0,2022,2,",
        "dee,1,20.0,,nan,Dee,,9,1Lap,4,0,2022,2,",
        "bo,1,22.1,16.0,1,Bo,Blue,30,7527.325,7,26,2022,10,2.0",
    ],
    "kart": [
        f"{SUMMARY_HEADER},Position,Driver,Laps,Grid,Time/Retired,Points,Driver.1,Unnamed: 8,Season,RaceNumber",
        "ann,1,9.5,7,1,Ann,,PL,207.071,125,B,4,2022,1",
    ],
}


def test_reproduces_legacy_bugs(spark, tmp_path):
    files = [
        (f"data/{name}", make_timestamp(), "\n".join(lines))
        for name, lines in INPUT_FILES.items()
    ]
    data_dir = write_data_dir(
        tmp_path, data_files=files, number_overrides=NUMBER_OVERRIDES
    )
    exported_df = merge_sources_legacy_export(spark, data_dir, f"{tmp_path}/output")
    assert {
        series: read_output_lines(
            tmp_path / f"output/legacy_merged_csv/series={series}"
        )
        for series in EXPECTED_LINES
    } == EXPECTED_LINES
    assert_rows_equal(
        exported_df,
        [
            (series, *line)
            for series, lines in EXPECTED_LINES.items()
            for line in enumerate(lines, start=1)
        ],
    )
