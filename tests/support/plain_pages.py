"""Reference implementations of the wiki page jobs, using a document tree built with the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise
from operator import itemgetter
from urllib.parse import urljoin

from lapledger.functions.headers import KNOWN_HEADERS
from tests.support.plain_cleaning import (
    get_latest_fetch_by_url,
    fields,
    group_by,
    race_key,
)
from tests.support.tables import load

_BASE_URL = "https://wiki.example"
_TAG_DEPTHS = {"table": 0, "tr": 1, "td": 2, "th": 2}


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def own(self, *tags):
        return [
            child
            for child in self.children
            if isinstance(child, Element) and child.tag in tags
        ]

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()

    def below(self, tag):
        return [
            node
            for node in self.descendants()
            if isinstance(node, Element) and node.tag == tag
        ]

    def texts(self):
        return [node for node in self.descendants() if isinstance(node, str)]

    def text(self):
        return " ".join(self.texts()).strip()

    def hrefs(self):
        return [
            link.attributes["href"]
            for link in self.below("a")
            if "href" in link.attributes
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page", {})]

    def _close(self, tag):
        while _TAG_DEPTHS.get(self.path[-1].tag, 0) >= max(_TAG_DEPTHS[tag], 1):
            self.path.pop()

    def handle_starttag(self, tag, attrs):
        if tag in _TAG_DEPTHS and tag != "table":
            self._close(tag)
        element = Element(tag, dict(reversed(attrs)))
        self.path[-1].children.append(element)
        if tag in _TAG_DEPTHS:
            self.path.append(element)

    def handle_endtag(self, tag):
        if tag in _TAG_DEPTHS:
            self._close(tag)
        if tag == self.path[-1].tag == "table":
            self.path.pop()

    def handle_data(self, data):
        self.path[-1].children.append(data)


@cache
def _parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def _parse_table(table):
    rows = [row.own("th", "td") for row in table.own("tr")]
    header_tokens = {
        text.strip()
        for row in rows
        for cell in row
        if cell.tag == "th"
        for text in cell.texts()
    }
    headers = [cell.text() for row in rows[:1] for cell in row if cell.tag == "th"]
    is_sortable = "sortable" in table.attributes["class"].split()
    return {
        "rows": rows,
        "headers": headers,
        "records": [
            [cell.text() for cell in row]
            for row in rows[1:-1]
            if len(row) == len(headers) > 0
        ],
        "sortable": is_sortable,
        "n_rows": len(rows),
        "n_cells": sum(map(len, rows)),
        "is_index": is_sortable and "Report" in header_tokens,
        "is_result": "Laps" in header_tokens
        and bool({"Points", "Pts."} & header_tokens),
    }


def _extract_tables(html):
    wikitables = (
        table
        for table in _parse_html(html).below("table")
        if "wikitable" in table.attributes.get("class", "").split()
    )
    return [
        {"table_idx": index, **_parse_table(table)}
        for index, table in enumerate(wikitables)
    ]


def _find_classification_table(html):
    candidates = (
        table
        for table in reversed(_extract_tables(html))
        if table["is_result"] and table["records"]
    )
    return next(candidates, {"headers": [], "records": []})


def _extract_result_rows(table):
    return [
        {"row_idx": index, **fields(table["headers"], record)}
        for index, record in enumerate(table["records"])
    ]


def _pages(data_dir):
    return get_latest_fetch_by_url(load(data_dir, "page_fetches"), "fetch_id")


def _parse_index_url(url):
    match = re.fullmatch(rf"{_BASE_URL}/([^/]+)/(\d{{4}})_Championship", url)
    return (
        {"series": match[1], "season": int(match[2])}
        if match and 2012 <= int(match[2]) <= 2023
        else None
    )


def _resolve_url(base_url, href):
    # urljoin does not normalize dot segments in absolute URLs, so convert same-site links to relative ones first.
    return urljoin(base_url, href.removeprefix(_BASE_URL)).partition("#")[0]


def html_tables(data_dir):
    return [
        {"url": url, **table}
        for url, page in _pages(data_dir).items()
        for table in _extract_tables(page["html"])
    ]


def html_records(data_dir):
    return [
        (table["url"], table["table_idx"], row_idx, col_idx, header, value)
        for table in html_tables(data_dir)
        for row_idx, record in enumerate(table["records"])
        for col_idx, (header, value) in enumerate(zip(table["headers"], record))
    ]


def _extract_index_rows(data_dir):
    for table in html_tables(data_dir):
        if table["is_index"] and (season_key := _parse_index_url(table["url"])):
            for round_no, row in enumerate(table["rows"][1:-1], start=1):
                last_cells = [cell for cell in row if cell.tag == "td"][-1:]
                href = next(
                    (href for cell in last_cells for href in cell.hrefs()), None
                )
                url = _resolve_url(table["url"], href) if href else None
                yield {
                    **season_key,
                    "index_url": table["url"],
                    "table_idx": table["table_idx"],
                    "round": round_no,
                    "url": url,
                }


def season_links(data_dir):
    return [row for row in _extract_index_rows(data_dir) if row["url"]]


def classification_pages(data_dir):
    pages = _pages(data_dir)
    for url, links in group_by(season_links(data_dir), itemgetter("url")).items():
        if (
            url in pages
            and (table := _find_classification_table(pages[url]["html"]))["records"]
        ):
            yield {**table, **min(links, key=race_key), "race": url.rpartition("/")[2]}


def extract_classifications(data_dir):
    return [
        {**report, **row}
        for report in classification_pages(data_dir)
        for row in _extract_result_rows(report)
    ]


def classification_feed(data_dir):
    for report in classification_pages(data_dir):
        headers = sorted(set(report["headers"]))
        records = [
            [record[report["headers"].index(name)] for name in headers]
            for record in report["records"]
        ]
        yield {
            **report,
            "year": report["season"],
            "header": headers,
            "records": records,
        }


def page_rejects(data_dir):
    pages = _pages(data_dir)
    stored_urls = {fetch["url"] for fetch in load(data_dir, "page_fetches")}

    def get_report_reject_reason(url):
        if url not in pages:
            return "bad_status" if url in stored_urls else "not_stored"
        tables = _extract_tables(pages[url]["html"])
        if not any(table["is_result"] for table in tables):
            return "no_result_table" if tables else "no_table"
        return (
            None
            if _find_classification_table(pages[url]["html"])["records"]
            else "empty_table"
        )

    for url in filter(_parse_index_url, stored_urls):
        if url not in pages or not any(
            table["is_index"] for table in _extract_tables(pages[url]["html"])
        ):
            reason = "no_index_table" if url in pages else "bad_status"
            yield {"url": url, **_parse_index_url(url), "round": None, "reason": reason}
    visited = set()
    for row in sorted(_extract_index_rows(data_dir), key=race_key):
        if not row["url"]:
            yield {**row, "url": row["index_url"], "reason": "no_link"}
        elif reason := (
            "repeated_link"
            if row["url"] in visited
            else get_report_reject_reason(row["url"])
        ):
            yield {**row, "reason": reason}
        visited.add(row["url"])


def header_drift(data_dir):
    for season, reports in group_by(
        classification_pages(data_dir), itemgetter("season")
    ).items():
        occurrences = [
            (header, index, report["url"])
            for report in reports
            for index, header in enumerate(report["headers"])
        ]
        for header, group in group_by(occurrences, itemgetter(0)).items():
            _, col_indices, urls = map(set, zip(*group))
            page_share = len(urls) / len(reports)
            yield season, header, len(urls), page_share, min(col_indices), max(
                col_indices
            ), header in KNOWN_HEADERS, min(urls)


def page_revision_changes(data_dir):
    def get_results_by_car(fetch):
        rows = reversed(_extract_result_rows(_find_classification_table(fetch["html"])))
        get_result_fields = itemgetter("pos", "points", "laps", "time_retired")
        return {row["car_no"]: get_result_fields(row) for row in rows if row["car_no"]}

    successful_fetches = [
        fetch for fetch in load(data_dir, "page_fetches") if fetch["status"] == 200
    ]
    for url, revisions in group_by(
        sorted(successful_fetches, key=itemgetter("fetched_at", "fetch_id")),
        itemgetter("url"),
    ).items():
        for previous, current in pairwise(revisions):
            before = get_results_by_car(previous)
            after = get_results_by_car(current)
            for car_no in before.keys() | after.keys():
                change_type = (
                    "added"
                    if car_no not in before
                    else "removed" if car_no not in after else "changed"
                )
                old = before.get(car_no, (None, None))
                new = after.get(car_no, (None, None))
                if old != new:
                    yield current["fetch_id"], car_no, url, previous[
                        "fetch_id"
                    ], change_type, old[0], new[0], old[1], new[1]


def crawl_depth(data_dir):
    pages = _pages(data_dir)
    outlinks = {
        url: {
            _resolve_url(url, href)
            for href in _parse_html(page["html"]).hrefs()
            if href
        }
        & (pages.keys() - {url})
        for url, page in pages.items()
    }
    depths = dict.fromkeys(filter(_parse_index_url, pages), 0)
    queue = list(depths)
    for url in queue:
        for target in outlinks[url] - depths.keys():
            depths[target] = depths[url] + 1
            queue.append(target)
    inlink_counts = Counter(
        target for targets in outlinks.values() for target in targets
    )
    return [(url, depths.get(url), inlink_counts[url]) for url in pages]


def stream_page_classifications(data_dir):
    pages = _pages(data_dir).values()
    return [
        {**page, **row}
        for page in pages
        for row in _extract_result_rows(_find_classification_table(page["html"]))
    ]
