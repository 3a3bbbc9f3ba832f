"""Synthetic wiki pages and API responses for a single race, small enough to verify by hand."""

import json
from decimal import Decimal

from tests.support.tables import make_timestamp, write_data_dir

INDEX_HTML = """<table class="wikitable sortable">
<tr><th>Round<th>Report
<tr><th>1<td><a href="2022_Alpha">Report</a>
<tr><th>2<td>Cancelled
<tr><th>3<td><a href="2022_Gamma">Report</a>
<tr><td colspan="2">Source
</table>"""

REPORT_HTML = """<table class="wikitable">
<tr><th>Pos.<th>No.<th>Driver<th>Laps<sup>1</sup><th>Time/Retired<th>Start<th>Tyres<th>Points
<tr><th>1<td>1<td>Ann<td>58<td>1:25:27.325<td>2<td>Soft<td>26<sup>1</sup>
<tr><th>2<td>16<td>Bo<td>58<td>+20.886<td>1<td><td>18
<tr><th>3<sup>2</sup><td>44<td>Cy<td>57<td>+1 lap<td>4<td>Hard<td>7.5
<tr><th>Ret<td>55<td>Dee<td>9<td>Engine<td>3<td>Hard<td>
<tr><th colspan="8">Fastest lap: Ann
<tr><th colspan="8">Source
</table>"""

DRIVER_NUMBERS = {"ann": "33", "bo": "16", "cy": "44", "dee": "55"}
PIT_STOPS = [
    ("ann", "22.000"),
    ("ann", "1:02.000"),
    ("bo", "23.500"),
    ("bo", ""),
    ("cy", "24"),
]
NUMBER_OVERRIDES = [(1, "gt", "ann", 2022, 1, "champion")]

MERGED_COLUMNS = [
    "driver_id",
    "n_pitstops",
    "median_pit_seconds",
    "position",
    "laps",
    "finish_seconds",
    "points",
]
MERGED_ROWS = [
    ("ann", 2, 42.0, "1", 58, 5127.325, 26),
    ("bo", 2, 23.5, "2", 58, 5148.211, 18),
    ("cy", 1, 24.0, "3", 57, 5148.211, Decimal("7.5")),
]


def _build_fetch_rows(content_by_url):
    return [
        (fetch_id, url, make_timestamp(), 200 if text else 429, text)
        for fetch_id, (url, text) in enumerate(content_by_url.items())
    ]


def write_tables(
    data_dir,
    wiki="https://wiki.example/gt",
    api="https://api.example/gt",
    stops=PIT_STOPS,
):
    """Write input tables where round 1 is complete, round 2 is cancelled and round 3's pit stop request returns HTTP 429."""
    drivers = [
        {"driverId": driver, "permanentNumber": number}
        for driver, number in DRIVER_NUMBERS.items()
    ]
    race = {
        "PitStops": [
            {"driverId": driver, "duration": duration} for driver, duration in stops
        ]
    }
    payloads = {
        "drivers": {"DriverTable": {"Drivers": drivers}},
        "2022/last/pitstops": {"RaceTable": {"round": "3"}},
        "2022/1/pitstops": {"RaceTable": {"Races": [race]}},
        "2022/3/pitstops": None,
    }
    responses = {
        f"{api}/{path}?limit=100&offset=0": data and json.dumps({"MRData": data})
        for path, data in payloads.items()
    }
    pages = {
        f"{wiki}/2022_Championship": INDEX_HTML,
        f"{wiki}/2022_Alpha": REPORT_HTML,
        f"{wiki}/2022_Gamma": REPORT_HTML,
    }
    return write_data_dir(
        data_dir,
        page_fetches=_build_fetch_rows(pages),
        api_responses=_build_fetch_rows(responses),
        number_overrides=NUMBER_OVERRIDES,
    )
