"""Tests for the column functions that parse cells, URLs, CSV text and JSON bodies. Malformed inputs are synthetic."""

import csv
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, concat, concat_ws, lit, when

from lapledger.functions.cells import clean_points, clean_position
from lapledger.functions.csv_text import csv_lines
from lapledger.functions.json_text import parse_object
from lapledger.functions.legacy import parse_legacy_finish, legacy_points
from lapledger.functions.names import name_form
from lapledger.functions.numbers import plain_decimal, whole_number
from lapledger.functions.times import (
    finish_kind,
    parse_finish_time_ms,
    stop_duration_ms,
)
from lapledger.functions.urls import DEFAULT_SITES, Sites, resolve_url
from tests.support import plain_files
from tests.support.checks import evaluate_column_function

# Each example is a batch of values because every example triggers a Spark job.
hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)

EXAMPLES = {
    whole_number: {
        "07": 7,
        "44.0": 44,
        " 9. ": 9,
        "1234567890": None,
        "-1": None,
        "4.5": None,
        "7\n": None,
        "٢": None,
    },
    plain_decimal: {
        "22": 22.0,
        " -1.50 ": -1.5,
        "+7.": 7.0,
        ".5": None,
        "nan": None,
        "1e3": None,
        "1d": None,
    },
    stop_duration_ms: {
        **{
            "22.345": 22_345,
            "1:02.345": 62_345,
            "31:05.010": 1_865_010,
            "22.3456": 22_345,
            "22.345s": 22_345,
        },
        **{
            "9.8765": 9_877,
            "123.456": 123_456,
            "22": 22_000,
            " 22.5": 22_500,
            "-0.0005": -1,
        },
        **dict.fromkeys([None, "", "n/a", "nan", "22,345", "1:02.3", "1:05:03.123"]),
    },
    clean_position: {
        "3 1": "3",
        "DSQ 2": "DSQ",
        "Ret 1": "Ret 1",
        "17†": "17†",
        "4 [ a ]": "4 [ a ]",
        "": None,
    },
    clean_points: {
        None: 0,
        "": 0,
        "25.": 25,
        "26 12": 26,
        "18 [ p ]": 18,
        "0.125": Decimal("0.13"),
        "10000": None,
    },
    legacy_points: {
        "": 0,
        "25.": 25,
        "26 1": 26,
        "18 [ p ]": 18,
        "25.0": 250,
        "26 12": 262,
        "26 [ a ]": None,
    },
    name_form: {
        "Ann Årberg": "annarberg",
        "ANN\xa0A\u030aRBERG": "annarberg",
        "O'Neil, Jr.": "oneiljr",
        "李": "",
    },
}


def assert_examples(spark, function, examples):
    assert (
        dict(zip(examples, evaluate_column_function(spark, function, examples)))
        == examples
    )


@pytest.mark.parametrize("function", EXAMPLES)
def test_parser_returns_expected_values(spark, function):
    assert_examples(spark, function, EXAMPLES[function])


def test_parses_finish_cells_with_current_and_legacy_rules(spark):
    def parse_current_and_legacy(text):
        kind = finish_kind(text)
        legacy = parse_legacy_finish(text)
        legacy_ms = when(
            legacy.kind.isin("absolute", "gap"),
            legacy.whole_seconds * 1000 + legacy.rest_ms,
        )
        return array(
            concat_ws(" ", kind, parse_finish_time_ms(text, kind)),
            concat_ws(" ", legacy.kind, legacy_ms, legacy.status),
        )

    examples = {
        "1:25:27.325 1": ["absolute 5127325", "absolute 5127325"],
        "3:27.071": ["absolute 207071", "absolute 207071"],
        "25:27.325": ["absolute 1527325", "absolute 7527325"],
        "1:25:27.3": ["status", "status 1:25:27.3"],
        "+5.678s": ["gap 5678", "gap 5600"],
        "+ 7.250": ["gap 7250", "gap 7200"],
        "+1:05.123": ["gap 65123", "gap 65000"],
        "+1:02:03.456": ["gap 3723456", "lapped"],
        "+2 laps 1": ["lapped", "lapped"],
        "+1 Lap": ["lapped", "status 1Lap"],
        "Collapsed suspension": ["status", "lapped"],
        "+tbc": ["status", "status tbc"],
        "": ["", ""],
    }
    assert_examples(spark, parse_current_and_legacy, examples)


@hypothesis_settings
@given(st.lists(st.integers(0, 10**9), min_size=50, max_size=100))
def test_formatted_duration_round_trips(spark, durations):
    texts = [
        f"{ms // 60_000}:{ms // 1000 % 60:02}.{ms % 1000:03}".removeprefix("0:")
        for ms in durations
    ]
    assert evaluate_column_function(spark, stop_duration_ms, texts) == durations


def test_resolve_url_follows_rfc_3986(spark):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "/./g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "g?y/../x#s": "http://a/b/c/g?y/../x",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "g;x=1/../y": "http://a/b/c/y",
        "HTTP://A/%c3%A9": "HTTP://A/%c3%A9",
    }
    assert_examples(
        spark, lambda href: resolve_url(lit("http://a/b/c/d;p?q"), href), examples
    )


def test_extracts_request_keys_from_api_urls(spark):
    def format_request_keys(path):
        request_keys = DEFAULT_SITES.api_keys(
            concat(lit("https://api.example/gt/"), path)
        )
        return when(
            request_keys["kind"].isNotNull(), concat_ws(" ", *request_keys.values())
        )

    examples = {
        "drivers?limit=100&offset=200": "drivers gt 200",
        "2021/last/pitstops?limit=100&offset=0": "last gt 2021 0",
        "2021/12/pitstops?limit=100&offset=100": "stops gt 2021 12 100",
        "2021/last/pitstops?limit=100&offset=100": None,
        "2021/01/pitstops?limit=100&offset=0": None,
        "drivers?limit=30&offset=0": None,
    }
    assert_examples(spark, format_request_keys, examples)


@pytest.mark.parametrize(
    ("sites", "url"),
    [
        (DEFAULT_SITES, "https://wiki.example/gt/2021_Championship"),
        (
            Sites("https://gt.example/wiki", "GT_(cup)", wiki_series="gt"),
            "https://gt.example/wiki/2021_GT_(cup)",
        ),
    ],
)
def test_index_url_round_trips(spark, sites, url):
    assert evaluate_column_function(
        spark, lambda text: sites.index_url(**sites.index_keys(text)), [url]
    ) == [url]
    assert evaluate_column_function(
        spark, lambda text: sites.index_keys(text)["series"], [url, f"{url}_2"]
    ) == ["gt", None]


def test_parse_object_accepts_only_well_formed_json_objects(spark):
    examples = {
        ' {"a": ["x"], "b": 1}\n': {"a": ["x"]},
        '{"a": {"x": 1}}': {"a": None},
        "{}": {"a": None},
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                '[{"a": []}]',
                '{"a": ["x"]',
                '{"a": ["x"]} x',
                "{'a': []}",
                '{"a": []}}',
            ]
        ),
        **dict.fromkeys(['{"a": []},"x":1', '{"a": []},"ended":true}garbage']),
        **dict.fromkeys(["{},{}", "{}]}", '{}],"x":[{}', "7", '"x"']),
    }
    assert_examples(spark, lambda text: parse_object(text, "a array<string>"), examples)


def test_parse_object_nulls_only_array_elements_with_wrong_type(spark):
    examples = {
        '{"a": [{"b": "1"}, "x"]}': {"a": [{"b": "1"}, None]},
        '{"a": ["{\\"b\\": \\"0\\"}", [], 5, {"b": "2"}]}': {
            "a": [None, None, None, {"b": "2"}]
        },
    }
    assert_examples(
        spark, lambda text: parse_object(text, "a array<struct<b: string>>"), examples
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*'ab ,,""\n\\é', "\r\n"]), max_size=25).map("".join),
        min_size=50,
    )
)
def test_csv_lines_matches_stdlib_csv_reader(spark, texts):
    assert evaluate_column_function(spark, csv_lines, texts) == [
        plain_files.parse_csv_rows(text) for text in texts
    ]


def test_csv_lines_does_not_truncate_long_quoted_field(spark):
    rows = [["note", "n"], ['say "x",\n' * 100_000, "1"]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert evaluate_column_function(
        spark, csv_lines, ["\ufeff" + buffer.getvalue()]
    ) == [rows]
