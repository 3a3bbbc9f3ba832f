"""Generate small input tables in which nearly every row is an edge case.

All names, URLs and malformed values are synthetic test data.
"""

import csv
import io
import json
from html import escape
from itertools import count, product
from random import Random

from tests.support.tables import make_timestamp, write_data_dir

SERIES = ["alpha", "béta x", "NULL"]
SEASONS = [2018, 2019, 2021, 2022, 2023, 2024]
ROUNDS = [1, 2, 3, 4, 10]
DRIVERS = [
    "ann",
    "bo",
    "Bo",
    " bo",
    "cy",
    "dee",
    "éli",
    "",
    'f,"g"',
    "hal",
    "\U0001d4b3",
    "\uff58",
]
NAMES = [
    ("Ann", "Årberg"),
    ("Bo", "Li"),
    ("Bo", "Lu"),
    (None, "Cy"),
    ("Dee", "O'Neil-Smith"),
    ("李", None),
    ("E", ""),
]
TYPED_NAMES = [
    "Ann Arberg",
    "ANN A\u030aRBERG",
    "An Arbreg",
    "Bo\xa0Li",
    "Bo La",
    "C",
    "Dee ONeil Smyth",
    "李",
    "",
    None,
]
NUMBERS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "6",
    "07",
    "8.0",
    " 9 ",
    "10.",
    "TBA",
    "",
    None,
    "1234567890",
    "3 1",
    "7\n",
]
DURATIONS = [
    "22.345",
    "22.345",
    "22.346",
    "23.000",
    "21.500",
    "30.000",
    "9.8765",
    "1:02.345",
    "31:05.010",
    "22.3456s",
    "22",
    " 22.5",
    "-1",
    "0",
    "+7.",
    "-0.0005",
    "",
    None,
    "n/a",
    "nan",
    "1e3",
    "22,345",
    "1:02.3",
    "1:05:03.123",
    "٢٢",
]
POSITIONS = [
    "1",
    "1",
    "2",
    "2",
    "3 1",
    "4",
    "5",
    "12",
    "0",
    "4 [ a ]",
    "17†",
    "DSQ 2",
    "Ret",
    "Ret 1",
    "x 7 8",
    "",
    None,
]
FINISHES = [
    "1:25:27.325",
    "1:25:27.325 1",
    "25:27.325",
    "3:27.071",
    "1:25:27.3",
    "+5.678",
    "+5.678s",
    "+ 7.25",
    "+20.8865",
    "+1:05.123 1",
    "+1:02:03.456",
    "+5[a]",
    "+5sec",
    "+5sé",
    "+1 lap",
    "+2 LAPS",
    "1 lapé",
    "+1 Lap",
    "+1 lapx",
    "+",
    "++-5+",
    "+a:5",
    "+tbc",
    "Collapsed suspension",
    "Battery + inverter",
    "ÉNGINE (oil)",
    " Gearbox 2: gone",
    "[a]",
    ' said "no",\r\nthen left ',
    "back\\slash\rreturn",
    "",
    None,
]
POINTS = [
    "25",
    "25.",
    "26 1",
    "26 12",
    "18 [ p ]",
    "12.5",
    "0.125",
    " 1",
    "0",
    "9999.999",
    "123456",
    "x",
    "",
    None,
]
LAPS = ["58", "58.0", "57", "3", "1", "0", "200", "58 1", "", None]
TEAMS = ["Red", "Red", "red", "Blue & Co", "", None]
HEADERS = [
    "Pos.",
    "No.",
    "Driver",
    "Constructor",
    "Laps",
    "Time/Retired",
    "Grid",
    "Points",
]
EXTRA_HEADERS = [
    "Start",
    "Tyres",
    "tyres",
    "Points",
    "Pts.",
    "Laps 1",
    "Season",
    "",
    "a.b `c`",
]
CELLS = dict(
    zip(
        HEADERS,
        [POSITIONS, NUMBERS, TYPED_NAMES, TEAMS, LAPS, FINISHES, NUMBERS, POINTS],
    )
)
STOP_FIELDS = {
    "driverId": [*DRIVERS, None],
    "lap": LAPS,
    "stop": NUMBERS,
    "time": ["14:05:11"],
    "duration": DURATIONS,
}


def _sample_races(rng, fraction=0.85):
    return [
        race for race in product(SERIES, SEASONS, ROUNDS) if rng.random() < fraction
    ]


def _generate_classification(rng):
    """Generate the headers and text rows of a race classification table with schema drift."""
    aliases = {"Laps": "Laps 1", "Points": "Pts."}
    headers = [
        aliases.get(name, name) if rng.random() < 0.2 else name for name in HEADERS
    ]
    headers = [name for name in headers if rng.random() > 0.03]
    headers += rng.sample(EXTRA_HEADERS, rng.choice([0, 0, 2]))
    if rng.random() < 0.3:
        rng.shuffle(headers)
    n_rows = rng.choice([0, 4] + [9] * 6)
    rows = [
        [rng.choice(CELLS.get(name, POINTS)) or "" for name in headers]
        for _ in range(n_rows)
    ]
    if rows and rng.random() < 0.7:
        rows[0] = [
            {"Pos.": "1", "Time/Retired": "1:30:00.001"}.get(name, text)
            for name, text in zip(headers, rows[0])
        ]
    return headers, [
        rng.choice([row] * 8 + [row[:3], [*row, "surplus"]]) for row in rows
    ]


def _generate_feeds(rng):
    stops, results, ids = [], [], count(1)
    for race in _sample_races(rng):
        for _ in range(rng.choice([1, 12, 25, 25, 130])):
            offset = rng.choice(
                [0, 22.345, 30, 30, 60, 90.000001, 299.999999, 300, rng.randrange(600)]
            )
            stopped_at = make_timestamp(race[2] * 150 + offset, year=race[1])
            received_at = make_timestamp(
                race[2] * 150 + offset + rng.choice([-5, 5, 5, 3600, 3600.000001]),
                year=race[1],
            )
            stop = (
                next(ids),
                *race,
                rng.choice([*DRIVERS, None]),
                rng.choice([1, 1, 2, 3, 7, 0, -1, None]),
                rng.choice([1, 2, 20, 30, 40, 57, 58, 0, None]),
                rng.choice(DURATIONS),
                None if rng.random() < 0.05 else stopped_at,
                received_at,
            )
            stops += [stop] * rng.choice([1, 1, 1, 3])
    for race in _sample_races(rng):
        for row_idx in sorted(
            rng.sample([*range(12), 20_000, 70_000, 70_001], rng.choice([1, 8, 14]))
        ):
            cells = [rng.choice(choices) for choices in CELLS.values()]
            if row_idx == 0:
                cells[0], cells[5] = "1", rng.choice(FINISHES[:3])
            results.append((next(ids), *race, row_idx, *cells, make_timestamp()))
    rng.shuffle(stops)
    rng.shuffle(results)
    return {"pit_stops": stops, "result_rows": results}


def _generate_reference_tables(rng):
    ids = count(1)
    entries = [
        (
            next(ids),
            series,
            driver,
            rng.choice(NUMBERS[:13]),
            *rng.choice(NAMES),
            make_timestamp(rng.randrange(4) * 2000),
        )
        for series, driver in rng.choices(
            list(product(SERIES, [*DRIVERS[:-1], None])), k=130
        )
    ]
    overrides = [
        (
            next(ids),
            rng.choice(SERIES),
            rng.choice(DRIVERS),
            rng.choice([2021, 2023, 2030]),
            number,
            None,
        )
        for number in rng.choices(range(-1, 9), k=30)
    ]
    return {
        "driver_entries": entries,
        "number_overrides": overrides,
        "championships": [
            ("alpha", "Alpha", "touring", "crawl"),
            ("béta x", "Beta", None, "crawl"),
            ("z", "Z", "x", "feed"),
        ],
        "race_calendar": [
            (
                next(ids),
                *race,
                rng.choice(["Prix", None]),
                rng.choice([-1, -1, -2, -3, -99, None]),
                None,
            )
            for race in _sample_races(rng)
        ],
        "circuits": [
            (-1, "Ring", None, 5.0, 300),
            (-2, "Park", "Nowhere", None, None),
            (-3, "Street", None, 3.0, 500),
        ],
    }


def _generate_fetch_history(rng, ids, url, make_content):
    """Generate fetch records for a URL, with failures, revisions and tied timestamps around a year boundary."""
    return [
        (
            next(ids),
            url,
            make_timestamp(rng.choice([-4_000_000, -0.5, -0.5, 0, 7200]), year=2024),
            rng.choice([200] * (5 if retry else 30) + [429, 500, None]),
            None if rng.random() < 0.04 else make_content(),
        )
        for retry in range(rng.choice([1, 1, 2, 4]))
    ]


def _render_html_table(rng, classes, header_cells, rows):
    close_tags = rng.random() < 0.7

    def render_element(tag, content):
        return f"<{rng.choice([tag, tag, tag.upper()])}>{content}" + (
            f"</{tag}>" if close_tags else ""
        )

    html_rows = [
        [render_element("th", cell) for cell in header_cells],
        *([render_element("td", cell) for cell in row] for row in rows),
    ]
    html_rows += [[render_element("th", "Source")]] * (rng.random() < 0.9)
    return f"<table title='a>b' class='{classes}'>{''.join(render_element('tr', ''.join(cells)) for cells in html_rows)}</table>"


def _generate_report_page(rng):
    def add_random_markup(text):
        escaped = escape(text)
        return rng.choice(
            [escaped] * 5
            + [
                escaped.replace(" ", "<sup>", 1),
                f"&nbsp;<b>{escaped}</b>\n",
                f"{escaped}<!-- </td><td>x -->",
                f"<table><tr><td>{escaped}</table>",
            ]
        )

    def generate_table():
        headers, rows = _generate_classification(rng)
        header_cells = [
            escape(name).replace(" 1", "<sup>1</sup>") + "\n" for name in headers
        ]
        classes = rng.choice(
            ["wikitable"] * 12 + ["x\twikitable sortable", "wikitable-old", "Wikitable"]
        )
        return _render_html_table(
            rng,
            classes,
            header_cells,
            [list(map(add_random_markup, row)) for row in rows],
        )

    script = '<script>\'<table class="wikitable"><a href="Essay_9">\'</script>'
    page = f"1 < 2 {script}<A HREF=Essay_{rng.randrange(3)}>more</A>"
    page += "".join(generate_table() for _ in range(rng.choice([1, 1, 2])))
    return (
        page[: page.rindex("<", 0, rng.randrange(200, len(page) + 1))]
        if rng.random() < 0.1
        else page
    )


def _generate_index_page(rng, series, season):
    def generate_report_cell(number):
        name = f"{season}_Race_{number}"
        href = rng.choice(
            [
                name,
                f"/{series}/{name}#Result",
                f"../{series}/./{name}",
                f"//wiki.example/{series}/{name}",
            ]
            * 3
            + [
                f"https://wiki.example/x/../{series}/{name}",
                "2021_Race_1",
                f"{name}?a=1&amp;b=2",
                "#top",
                "",
            ]
        )
        return rng.choice(
            [f'<a name="n"></a><a href="{href}">Report</a> <a href="other">x</a>'] * 9
            + ["Cancelled"]
        )

    def generate_table():
        rows = [
            ["<a href='first'>Race</a>", generate_report_cell(number)]
            for number in rng.sample(range(1, 6), 4)
        ]
        classes = rng.choice(["sortable wikitable"] * 9 + ["wikitable"])
        return _render_html_table(
            rng, classes, ["Event", "<i> Report </i>"], [*rows, []]
        )

    return "".join(generate_table() for _ in range(rng.choice([1, 1, 2])))


def _pages(rng):
    fetches, ids = [], count(1)
    for series in SERIES:
        base_url = f"https://wiki.example/{series}"
        for season in SEASONS:
            fetches += _generate_fetch_history(
                rng,
                ids,
                f"{base_url}/{season}_Championship",
                lambda: _generate_index_page(rng, series, season),
            )
            for number in rng.sample(range(1, 6), rng.choice([4, 5])):
                fetches += _generate_fetch_history(
                    rng,
                    ids,
                    f"{base_url}/{season}_Race_{number}",
                    lambda: _generate_report_page(rng),
                )
        for number in range(11):
            links = f'<a href="Essay_{number + 1}#a"><a href="./Essay_{number + 1}"><a href="#top"><a href="Essay_1">'
            fetches.append(
                (next(ids), f"{base_url}/Essay_{number}", make_timestamp(), 200, links)
            )
    return fetches


def _generate_response_body(rng, data):
    text = json.dumps({"MRData": data}, ensure_ascii=rng.random() < 0.5)
    malformed_bodies = [
        text[:-1],
        text[: len(text) // 2],
        f"{text} trailing",
        f"{text}}}",
        f'{text},"x":1',
        f'{text},"ended":true}}garbage',
        f"{text},{text}",
        f"{text}]}}",
        f"[{text}]",
        text.replace('"', "'"),
        text.replace('",', '"', 1),
        "",
        "null",
        "{}",
        '{"MRData": "down"}',
        '{"MRData": {"DriverTable": {"Drivers": {}}, "RaceTable": {"round": "3", "Races": "none"}}}',
    ]
    mixed_type_bodies = [
        text.replace("}]}]", '}]}, "x"]'),
        text.replace("}]}]", '}, "x", 7, [], null]}]'),
        text.replace('"Drivers": [{', '"Drivers": ["x", {'),
    ]
    return rng.choice(
        malformed_bodies
        if rng.random() < 0.15
        else [text, f" \n{text}\n", *mixed_type_bodies]
    )


def _generate_responses(rng):
    def drop_random_fields(fields):
        return {name: value for name, value in fields.items() if rng.random() > 0.05}

    def generate_drivers_body():
        ids = rng.choices([*DRIVERS, None], k=rng.choice([0, 14, 14]))
        driver_records = [
            drop_random_fields(
                {"driverId": driver, "permanentNumber": rng.choice(NUMBERS[:13])}
            )
            for driver in ids
        ]
        return _generate_response_body(
            rng, {"DriverTable": {"Drivers": driver_records}}
        )

    def generate_stop():
        return drop_random_fields(
            {name: rng.choice(choices) for name, choices in STOP_FIELDS.items()}
        )

    def generate_stops_body():
        races = [
            drop_random_fields({"PitStops": [generate_stop() for _ in range(n)]})
            for n in rng.choices([0, 5] + [12] * 8, k=rng.choice([0, 2] + [1] * 8))
        ]
        race_table = drop_random_fields(
            {
                "round": rng.choice(["3", "4", "10.0"] * 4 + ["2", "0", "last"]),
                "Races": races,
            }
        )
        return _generate_response_body(
            rng,
            drop_random_fields(
                {
                    "total": rng.choice(["12", "12", "24", "301", "0", "x"]),
                    "RaceTable": race_table,
                }
            ),
        )

    responses, ids = [], count(1)
    for series in SERIES:
        base_url = f"https://api.example/{series}"
        for offset in ("0", "100", "200", "1300", "00"):
            responses += _generate_fetch_history(
                rng,
                ids,
                f"{base_url}/drivers?limit=100&offset={offset}",
                generate_drivers_body,
            )
        for season, race, offset in product(
            SEASONS, [*ROUNDS, 0, "01", "last"], [0, 100, 150]
        ):
            if rng.random() < (0.92 if offset == 0 else 0.2):
                responses += _generate_fetch_history(
                    rng,
                    ids,
                    f"{base_url}/{season}/{race}/pitstops?limit=100&offset={offset}",
                    generate_stops_body,
                )
    return responses


def _render_csv(rng, rows):
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
    suffix = rng.choice(
        ["", "", "", line_end * 2, '""\n', " \n", 'a"b,"c"d"e', '2,"never closed,\n3,4']
    )
    return rng.choice(["", "\ufeff", f"\ufeff{line_end}"]) + buffer.getvalue() + suffix


def _generate_files(rng):
    def generate_summary_rows():
        choices = {
            "DriverId": DRIVERS,
            "NPitstops": LAPS,
            "MedianPitStopDuration": DURATIONS,
            "DriverNumber": NUMBERS,
        }
        headers = rng.sample(list(choices), rng.choice([4] * 9 + [3]))
        n_rows = rng.choice([0, 9, 9, 9])
        return [
            headers,
            *([rng.choice(choices[name]) for name in headers] for _ in range(n_rows)),
        ]

    def generate_result_rows():
        headers, rows = _generate_classification(rng)
        return rng.choice([[headers, *rows]] * 15 + [[]])

    def generate_content(name):
        return _render_csv(
            rng, generate_summary_rows() if "API" in name else generate_result_rows()
        )

    names = ["x/2021/API_1", "x/2021/API_2.csv", "x/unknown/WIKI_1_a", "x/2021/api_1_a"]
    names += ["x/21/WIKI_1_", "x//API_1_", "API_1_a"]
    for series, season, number in _sample_races(rng):
        candidates = [f"API_{number}_{season}.csv", f"WIKI_{number}_Race.csv"] * 4
        candidates += [f"APIX_0{number}_b", f"WIKI_{number}_É"]
        names += (
            f"{series}/{season}/{name}"
            for name in sorted(set(rng.sample(candidates, 4)))
        )
    return [
        (f"data/{name}", make_timestamp(rng.randrange(9)), generate_content(name))
        for name in names
    ]


def write_tables(data_dir, seed=0):
    """Write all input tables to ``data_dir`` and return its path."""
    rng = Random(seed)
    return write_data_dir(
        data_dir,
        **_generate_feeds(rng),
        **_generate_reference_tables(rng),
        page_fetches=_pages(rng),
        api_responses=_generate_responses(rng),
        data_files=_generate_files(rng),
    )
