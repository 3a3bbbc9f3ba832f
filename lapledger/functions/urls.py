"""Builds, parses and resolves wiki and timing API URLs."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from lapledger.functions.sharing import evaluate_once
from lapledger.functions.text import regexp_extract_or_null

PAGE_SIZE = 100
# Pagination offsets that a run requests from each series' drivers endpoint.
DRIVER_OFFSETS = range(0, 12 * PAGE_SIZE, PAGE_SIZE)

_NUMBER_PATTERN = r"(0|[1-9]\d{0,8})"
_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"
_URL_PARTS_PATTERN = rf"(?s)^((?:{_SCHEME_PATTERN})?(?://[^/?#]*)?)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class Sites:
    """URL configuration for the sites that the stored pages and responses were fetched from.

    The path segment after each root URL identifies the series. A single-series wiki has no such segment, in which
    case ``wiki_series`` supplies the series name used by the timing API.
    """

    wiki_root: str = "https://wiki.example"
    index_title: str = "Championship"
    api_root: str = "https://api.example"
    wiki_series: str | None = None

    def index_url(self, series: Column, season: Column) -> Column:
        """Build the URL of the index page that lists a season's races."""
        series_segments = [] if self.wiki_series else [series]
        return concat_ws(
            "/",
            lit(self.wiki_root),
            *series_segments,
            concat_ws("_", season, lit(self.index_title)),
        )

    def index_keys(self, url: Column) -> dict[str, Column]:
        """Extract ``series`` and ``season`` from a season index URL. Both are null for any other URL."""
        series_pattern = "()" if self.wiki_series else "([^/]+)/"
        pattern = rf"^{re.escape(self.wiki_root)}/{series_pattern}(\d{{4}})_{re.escape(self.index_title)}\z"
        series = (
            when(url.rlike(pattern), self.wiki_series)
            if self.wiki_series
            else regexp_extract_or_null(url, pattern, 1)
        )
        return {
            "series": series,
            "season": regexp_extract_or_null(url, pattern, 2).cast("int"),
        }

    def api_url(self, series: Column, resource: Column, page_offset: Column) -> Column:
        """Build the URL for one page of an API resource such as ``drivers`` or ``2021/4/pitstops``."""
        template = f"%s/%s/%s?limit={PAGE_SIZE}&offset=%d"
        return format_string(
            template, lit(self.api_root), series, resource, page_offset
        )

    def _api_pattern(self, resource: str, offset: str = _NUMBER_PATTERN) -> str:
        return rf"^{re.escape(self.api_root)}/([^/]+)/(?:{resource})\?limit={PAGE_SIZE}&offset={offset}\z"

    def api_keys(self, url: Column) -> dict[str, Column]:
        """Extract the request ``kind``, ``series``, ``season``, ``round`` and ``page_offset`` from an API URL.

        ``kind`` is ``drivers``, ``last`` (a season's final race) or ``stops``, and null for any other URL.
        """
        kind = (
            when(
                url.rlike(
                    self._api_pattern(f"{_NUMBER_PATTERN}/{_NUMBER_PATTERN}/pitstops")
                ),
                "stops",
            )
            .when(url.rlike(self._api_pattern("drivers")), "drivers")
            .when(
                url.rlike(
                    self._api_pattern(f"{_NUMBER_PATTERN}/last/pitstops", offset="0")
                ),
                "last",
            )
        )
        pattern = self._api_pattern(
            f"drivers|{_NUMBER_PATTERN}/(?:last|{_NUMBER_PATTERN})/pitstops"
        )
        return {
            "kind": kind,
            "series": regexp_extract_or_null(url, pattern, 1),
            "season": regexp_extract_or_null(url, pattern, 2).cast("int"),
            "round": regexp_extract_or_null(url, pattern, 3).cast("int"),
            "page_offset": regexp_extract_or_null(url, pattern, 4).cast("int"),
        }


DEFAULT_SITES = Sites()


def _split_url(url: Column) -> list[Column]:
    return [regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)]


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    origin, path, query = _split_url(url)
    # A trailing dot segment refers to a directory, so the result needs a trailing slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(url.contains("/."), concat(origin, normalized_path, query)).otherwise(
        url
    )


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` per RFC 3986 and drop the fragment. Case and escapes are preserved."""
    origin, path, query = _split_url(base_url)
    link = substring_index(href, "#", 1)
    base_dir = when(path == "", "/").otherwise(regexp_extract(path, r"(?s)^.*/", 0))
    prefix = (
        when(link.startswith("//"), regexp_extract(base_url, f"^{_SCHEME_PATTERN}", 0))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), concat(origin, path))
        .when(link == "", concat(origin, path, query))
        .when(link.rlike(f"^{_SCHEME_PATTERN}"), "")
        .otherwise(concat(origin, base_dir))
    )
    return evaluate_once(concat(prefix, link), _remove_dot_segments)
