"""Parses and serializes whole CSV files with built-in expressions.

Spark's CSV source maps columns by position across files, so values end up in the wrong column when headers differ.
Reading each file as a single value keeps its header and records together, without a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

# A field is quoted only if it starts with a quote, and an unclosed quote extends to the end of the input. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"(?:\A\uFEFF)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(field)


def _split_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def csv_lines(content: Column) -> Column:
    """Parse CSV content into arrays of untrimmed fields, one per non-empty line, dropping any byte-order mark."""
    return transform(
        array_remove(regexp_extract_all(content, lit(_LINE_PATTERN), 1), ""),
        _split_fields,
    )


def csv_line(fields: Column) -> Column:
    """Serialize a string array as a CSV line with minimal quoting and no line terminator. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[,"\r\n]'), quoted).otherwise(field)

    is_blank = (size(fields) == 1) & (coalesce(get(fields, 0), lit("")) == "")
    return when(is_blank, '""').otherwise(
        array_join(transform(fields, quote_if_needed), ",", "")
    )


def format_csv(rows: Column) -> Column:
    """Serialize an array of string arrays as CSV file content, terminating each line with a line feed."""
    return concat(array_join(transform(rows, csv_line), "\n"), lit("\n"))
