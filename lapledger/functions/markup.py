"""Extracts tables and links from HTML.

Built-in expressions cannot handle nested tables or omitted end tags, so this step runs in a Python UDF, vectorized
over all tags in a batch of pages. It only extracts page content. Selecting tables, building records and resolving
links is left to Spark.
"""

import re
import sys
from collections.abc import Callable
from html import escape, unescape
from html.entities import html5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CHUNK_BYTES = 2_000_000

_TAG_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_IRREGULAR_MARKUP_PATTERN = re.compile(
    rf"""<(?!(?!script|style)/?[a-z][^<>=]*+(?:="[^"<>]*+"[^<>=]*+)*+>)(?:                  # all but a plain tag:
        (script|style)(?=[\s/>]){_TAG_ATTRIBUTES_PATTERN}>(?P<raw>.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)  # an element of raw text
      | (?P<tag>/?[a-z]{_TAG_ATTRIBUTES_PATTERN})>                                                   # a tag that may hold < or >
      | !(?=--).*?(?:-->|\Z)                                                             # a comment
      | [!?/][^>]*+>?                                                                    # a declaration
      | [a-z].*                                                                          # a tag that is cut off
    )?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"/?[^\s/]*", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In an attribute, a name with no semicolon is not an entity if "=" follows, which keeps "?a=1&copy=2" intact.
_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|(\w++(?:;|(?!=))))", re.ASCII)

(
    _PAGE,
    _TABLE,
    _END_TABLE,
    _END_ROW,
    _ROW,
    _HEADER_CELL,
    _DATA_CELL,
    _END_CELL,
    _LINK,
    _OTHER,
) = range(10)
_TAG_KINDS = {
    "#page": _PAGE,
    "table": _TABLE,
    "/table": _END_TABLE,
    "tr": _ROW,
    **dict.fromkeys(
        [
            "/tr",
            "thead",
            "/thead",
            "tbody",
            "/tbody",
            "tfoot",
            "/tfoot",
            "caption",
            "colgroup",
        ],
        _END_ROW,
    ),
    "th": _HEADER_CELL,
    "td": _DATA_CELL,
    **dict.fromkeys(["/th", "/td"], _END_CELL),
    "a": _LINK,
}

_CELL_TYPE = pa.struct(
    [("is_header", pa.bool_()), ("text", pa.string()), ("href", pa.string())]
)
_TABLES_TYPE = pa.list_(
    pa.struct(
        [
            ("classes", pa.string()),
            ("tokens", pa.list_(pa.string())),
            ("rows", pa.list_(pa.list_(_CELL_TYPE))),
        ]
    )
)


def _normalize_markup(markup: re.Match) -> str:
    """Rewrite the matched markup so that every ``<`` starts a tag that ends at the next ``>``."""
    if markup["tag"]:
        return f"<{markup['tag'].replace('<', '&lt;').replace('>', '&gt;')}>"
    return "&lt;" if markup[0] == "<" else f"<>{escape(markup['raw'] or '')}<>"


def _map_distinct(
    texts: pa.Array, func: Callable[[str], object], return_type: pa.DataType
) -> pa.Array:
    encoded = texts.dictionary_encode()
    return pa.array(
        [func(text) for text in encoded.dictionary.to_pylist()], return_type
    ).take(encoded.indices)


def _extract_attribute(tags: pa.Array, wanted: str) -> pa.Array:
    def decode_entity(entity: re.Match) -> str:
        return html5.get(entity[1], entity[0]) if entity[1] else unescape(entity[0])

    def extract_value(tag: str) -> str | None:
        value = next(
            (
                "".join(groups)
                for name, *groups in _ATTRIBUTE_PATTERN.findall(tag)
                if name.lower() == wanted
            ),
            None,
        )
        return value and _ENTITY_PATTERN.sub(decode_entity, value)

    return _map_distinct(tags, extract_value, pa.string())


def _group_into_lists(
    items: pa.Array, positions: np.ndarray, group_starts: np.ndarray
) -> pa.Array:
    """Group ``items`` by their sorted ``positions`` into one list per range beginning at each of ``group_starts``."""
    offsets = np.append(np.searchsorted(positions, group_starts), len(items))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def _split_at_tags(pages: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Tokenize pages into tag kinds, tags and the text after each tag. Each page starts with a ``_PAGE`` sentinel."""
    normalized = [
        "#page>" + _IRREGULAR_MARKUP_PATTERN.sub(_normalize_markup, page or "")
        for page in pages.to_pylist()
    ]
    segments = (
        pc.split_pattern(pa.array(normalized, pa.string()), "<")
        .flatten()
        .dictionary_encode()
    )
    tags_and_texts = pc.split_pattern(segments.dictionary, ">", max_splits=1).flatten()
    tags = tags_and_texts[::2]
    texts = tags_and_texts[1::2]
    kinds = _map_distinct(
        tags,
        lambda tag: _TAG_KINDS.get(_TAG_NAME_PATTERN.match(tag)[0].lower(), _OTHER),
        pa.int8(),
    )
    return (
        kinds.take(segments.indices).to_numpy(),
        tags.take(segments.indices),
        texts.take(segments.indices),
    )


def _locate_table_parts(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end positions for each table's start tag and its own row and cell tags, grouped by table."""
    boundaries = np.flatnonzero(kinds <= _END_TABLE)
    table_ends = []
    open_tables = []
    innermost_tables = []
    for boundary, kind in zip(boundaries, kinds[boundaries].tolist()):
        if kind == _TABLE:
            open_tables.append(len(table_ends))
            table_ends.append(len(kinds))
        elif open_tables:
            for _ in range(len(open_tables) if kind == _PAGE else 1):
                table_ends[open_tables.pop()] = boundary
        innermost_tables.append(open_tables[-1] if open_tables else -1)

    positions = np.flatnonzero(
        np.isin(kinds, (_TABLE, _ROW, _END_ROW, _HEADER_CELL, _DATA_CELL, _END_CELL))
    )
    table_ids = np.array(innermost_tables)[
        np.searchsorted(boundaries, positions, side="right") - 1
    ]
    sort_order = np.argsort(table_ids, kind="stable")[np.count_nonzero(table_ids < 0) :]
    positions, next_positions = positions[sort_order], np.roll(
        positions[sort_order], -1
    )
    ends = np.where(
        kinds[next_positions] == _TABLE,
        np.array(table_ends, int)[table_ids[sort_order]],
        next_positions,
    )
    keep_mask = kinds[positions] != _END_CELL
    return positions[keep_mask], ends[keep_mask]


def _extract_text_nodes(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the decoded text nodes in each span, along with each node's span index. Spans may be nested."""
    has_text = pc.binary_length(texts).to_numpy() > 0
    nodes = texts.filter(has_text)
    node_offsets = np.append(0, np.cumsum(has_text))
    needs_decoding = pc.match_substring(nodes, "&")
    nodes = pc.replace_with_mask(
        nodes,
        needs_decoding,
        _map_distinct(nodes.filter(needs_decoding), unescape, pa.string()),
    )
    counts = node_offsets[ends] - node_offsets[starts]
    span_ids = np.repeat(np.arange(len(starts)), counts)
    return (
        nodes.take(
            np.arange(len(span_ids))
            + (node_offsets[ends] - np.cumsum(counts))[span_ids]
        ),
        span_ids,
    )


def _extract_links(kinds: np.ndarray, tags: pa.Array) -> tuple[pa.Array, np.ndarray]:
    positions = np.flatnonzero(kinds == _LINK)
    hrefs = _extract_attribute(tags.take(positions), "href")
    return hrefs.drop_null(), positions[hrefs.is_valid().to_numpy(zero_copy_only=False)]


def scan_tables(pages: pa.Array) -> pa.Array:
    """Extract each page's tables in start tag order. Requires at least one page. See ``html_tables`` for the schema."""
    kinds, tags, texts = _split_at_tags(pages)
    starts, ends = _locate_table_parts(kinds)
    part_kinds = kinds[starts]
    is_cell = np.isin(part_kinds, (_HEADER_CELL, _DATA_CELL))
    # A cell outside a row implicitly starts a new row.
    is_row = (part_kinds == _ROW) | (
        is_cell & np.isin(np.roll(part_kinds, 1), (_TABLE, _END_ROW))
    )
    tables = np.flatnonzero(part_kinds == _TABLE)
    rows = np.flatnonzero(is_row)
    cells = np.flatnonzero(is_cell)

    is_header = part_kinds[cells] == _HEADER_CELL
    nodes, node_cell_ids = _extract_text_nodes(texts, starts[cells], ends[cells])
    cell_texts = pc.utf8_trim_whitespace(
        pc.binary_join(_group_into_lists(nodes, cells[node_cell_ids], cells), " ")
    )
    tokens = pc.utf8_trim_whitespace(nodes.filter(is_header[node_cell_ids]))

    hrefs, link_positions = _extract_links(kinds, tags)
    link_starts, link_ends = np.searchsorted(
        link_positions, [starts[cells], ends[cells]]
    )
    cell_links = hrefs.take(pa.array(link_starts, mask=link_starts == link_ends))

    cell_values = pa.StructArray.from_arrays(
        [is_header, cell_texts, cell_links], fields=_CELL_TYPE
    )
    table_values = [
        _extract_attribute(tags.take(starts[tables]), "class").fill_null(""),
        _group_into_lists(
            tokens, cells[node_cell_ids][is_header[node_cell_ids]], tables
        ),
        _group_into_lists(_group_into_lists(cell_values, cells, rows), rows, tables),
    ]
    all_tables = pa.StructArray.from_arrays(
        table_values, fields=_TABLES_TYPE.value_type
    )
    return _group_into_lists(all_tables, starts[tables], np.flatnonzero(kinds == _PAGE))


def scan_links(pages: pa.Array) -> pa.Array:
    """Extract each page's link targets. Requires at least one page."""
    kinds, tags, _ = _split_at_tags(pages)
    return _group_into_lists(
        *_extract_links(kinds, tags), np.flatnonzero(kinds == _PAGE)
    )


def _make_chunked_udf(
    scan_func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Wrap ``scan_func`` in an Arrow UDF that processes a few megabytes at a time to bound memory usage."""

    def scan_batch(pages: pa.Array) -> pa.Array:
        chunk_ids = (
            np.cumsum(pc.binary_length(pages).fill_null(0).to_numpy())
            // _MAX_CHUNK_BYTES
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        chunk_results = [
            scan_func(pages.slice(start, size)) for start, size in zip(starts, sizes)
        ]
        # Arrow's allocator retains freed memory, which would accumulate in a worker that processes many batches.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(chunk_results, return_type).combine_chunks()

    return arrow_udf(scan_batch, from_arrow_type(return_type))


def html_tables(html: Column) -> Column:
    """Extract a page's tables as an array of structs with ``classes``, ``tokens`` and ``rows``.

    ``classes`` is the class attribute, and ``tokens`` are the trimmed text nodes in the table's ``th`` cells. A row is
    an array of cells. A cell has ``is_header``, ``text`` (all descendant text nodes, joined by a space and trimmed)
    and the ``href`` of its first link. Rows and cells belong to their innermost enclosing table.
    """
    return _make_chunked_udf(scan_tables, _TABLES_TYPE)(html)


def html_links(html: Column) -> Column:
    """Extract the distinct, non-empty ``href`` values of a page's ``a`` elements, with entities decoded."""
    return array_except(
        _make_chunked_udf(scan_links, pa.list_(pa.string()))(html), array(lit(""))
    )
