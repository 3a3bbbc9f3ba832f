"""Looks up a record's cells by header, to tolerate schema drift in column order and names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

# Header aliases for each race result field, in priority order.
RESULT_HEADERS = {
    "pos": ("Pos.",),
    "car_no": ("No.",),
    "driver": ("Driver",),
    "constructor": ("Constructor",),
    "laps": ("Laps", "Laps 1"),
    "time_retired": ("Time/Retired",),
    "grid": ("Grid",),
    "points": ("Points", "Pts."),
}
# Recognised headers that are excluded from merged tables.
DROPPED_HEADERS = ("Start",)

RESULT_FIELDS = tuple(RESULT_HEADERS)
KNOWN_HEADERS = [
    *(header for aliases in RESULT_HEADERS.values() for header in aliases),
    *DROPPED_HEADERS,
]
LABELLED_CELLS_SCHEMA = "array<struct<header: string, value: string>>"


def find_column_index(headers: Column, *aliases: str) -> Column:
    """Return the leftmost index in ``headers`` of the first matching alias, or -1 if none matches."""
    preferred, *fallbacks = aliases
    index = (array_position(headers, preferred) - 1).cast("int")
    return (
        when(index >= 0, index).otherwise(find_column_index(headers, *fallbacks))
        if fallbacks
        else index
    )


def cell(headers: Column, values: Column, *aliases: str) -> Column:
    """Return a record's value for the first alias found in ``headers``, or null if none matches."""
    return get(values, find_column_index(headers, *aliases))


def find_result_indexes(
    headers: Column, fields: Sequence[str] = RESULT_FIELDS
) -> Column:
    """Return the column index of each result field in ``fields``, with -1 for missing fields."""
    return array(
        *(find_column_index(headers, *RESULT_HEADERS[field]) for field in fields)
    )


def find_other_indexes(headers: Column, indexes: Column) -> Column:
    """Return the column indexes that are not in ``indexes``."""
    return array_except(sequence(lit(0), size(headers) - 1), indexes)


def label_cells(headers: Column, values: Column, indexes: Column) -> Column:
    """Return a record's cells at ``indexes`` as header/value structs matching ``LABELLED_CELLS_SCHEMA``."""
    return transform(
        indexes,
        lambda index: struct(
            get(headers, index).alias("header"), get(values, index).alias("value")
        ),
    )


def unknown_cells(cells: Column) -> Column:
    """Filter a ``LABELLED_CELLS_SCHEMA`` array to the non-empty cells with unknown headers."""
    return F.filter(
        cells, lambda item: (item["value"] != "") & ~item["header"].isin(KNOWN_HEADERS)
    )


def map_header_to_field(header: Column) -> Column:
    """Map a header to its result field name, or null if it has none."""
    return coalesce(
        *(
            when(header.isin(*aliases), field)
            for field, aliases in RESULT_HEADERS.items()
        )
    )
