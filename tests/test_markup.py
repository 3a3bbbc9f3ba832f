"""Test table and link extraction from HTML. The malformed markup is synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from lapledger.functions.markup import html_links, html_tables, scan_tables
from tests.support.checks import evaluate_column_function


def extract_tables(*pages):
    return scan_tables(pa.array(pages, pa.string())).to_pylist()


def extract_cell_texts(page):
    return [
        [[cell["text"] for cell in row] for row in table["rows"]]
        for table in extract_tables(page)[0]
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (None, []),
        ("<p>no table</td></table>", []),
        ("<table></table>", [[]]),
        ("<TABLE><TR><Th>a<td>b<tr><td>c</table>d", [[["a", "b"], ["c"]]]),
        ("<table><td>a</tr><td>b<tbody><td>c", [[["a"], ["b"], ["c"]]]),
        ("<table><tr></tr><tr><td></td>outside<td>b</td></tr>", [[[], ["", "b"]]]),
        (
            "<table><tr><td>26<sup>1</sup><td><b><i>a</i></b> b<td>c<!-- </td><td> -->d",
            [[["26 1", "a  b", "c d"]]],
        ),
        (
            "<table><tr><td>&nbsp;R&amp;D &ccaron;&#x27;&amp;lt; \n<td>1 < 2 > 0",
            [[["R&D č'&lt;", "1 < 2 > 0"]]],
        ),
        ("<table><tr><td title='>' lang=\"<td>\">a", [[["a"]]]),
        ("<script>'<table>'</script><style>td>b{}<table></style><!-- <table> -->", []),
        (
            "<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e",
            [[["a b c d", "e"]], [["b", "c"]]],
        ),
        ('<table><tr><td>a<td class="cut o', [[["a"]]]),
    ],
)
def test_extracts_rows_and_cells(page, expected):
    assert extract_cell_texts(page) == expected


def test_extracts_classes_header_tokens_and_first_links():
    page = "<table data-class=x CLASS='a b'><tr><th> Laps<sup>1</sup><td><a id=n></a><a href=y>1</a><a href=z><td>2"
    [[table]] = extract_tables(page)
    assert (table["classes"], table["tokens"]) == ("a b", ["Laps", "1"])
    cells = [(cell["is_header"], cell["href"]) for cell in table["rows"][0]]
    assert cells == [(True, None), (False, "y"), (False, None)]


HTML_FRAGMENTS = [
    "<table>",
    "</table>",
    "<tr>",
    "</tr>",
    "<td>",
    "<th>",
    "</td>",
    "<a href=x>",
    "<!--",
    "<script>",
    *'a <>"&',
]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=20).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_pages_in_batch_are_parsed_independently(pages):
    assert extract_tables(*pages) == [extract_tables(page)[0] for page in pages]


def test_links_are_distinct_and_decoded(spark):
    page = '<a href="?a=1&amp;b=2&copy=3"><A HREF=x><a href="x"><a href=""><a name=y><!-- <a href=z> --><link href=w>'
    assert evaluate_column_function(spark, html_links, [page, None]) == [
        ["?a=1&b=2&copy=3", "x"],
        [],
    ]


def test_multi_megabyte_pages_are_not_truncated(spark):
    pages = [
        "<table>" + "<tr><td>some text</td></tr>" * n_rows
        for n_rows in (1, 100_000, 2, 90_000)
    ]
    assert evaluate_column_function(
        spark, lambda page: size(html_tables(page)[0]["rows"]), pages
    ) == [1, 100_000, 2, 90_000]
