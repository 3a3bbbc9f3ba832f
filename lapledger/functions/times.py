"""Parsers for pit stop durations and finish cells.

Times are represented internally as integer milliseconds, so that sums, medians and ties are exact. They are converted
to seconds only for output.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    get,
    lit,
    regexp_extract,
    replace,
    reverse,
    split,
    trunc,
    unix_seconds,
    when,
    zeroifnull,
)

from lapledger.functions.numbers import plain_decimal
from lapledger.functions.text import regexp_extract_or_null

# Timing patterns. Each is anchored at the start; trailing text, such as a footnote marker, is ignored.
STOP_DURATION_PATTERN = r"^((?:\d{1,6}:)?\d{2}\.\d{3})"
RACE_TIME_PATTERN = r"^((?:\d{1,2}:)?\d{1,2}:\d{2}\.\d{3})"
LAPS_BEHIND_PATTERN = r"(?i)^\+?\s*(\d{1,6})\s*laps?(?!\w)"
TIME_GAP_PATTERN = r"^\+\s*((?:\d{1,6}:){0,2}\d{1,6}(?:\.\d+)?)(?:\s|s(?!\w)|\[|\z)"


def to_seconds(milliseconds: Column) -> Column:
    """Convert milliseconds to seconds, as the nearest double."""
    return milliseconds / 1000


def _parse_duration_ms(duration: Column) -> Column:
    """Parse well-formed ``[[hours:]minutes:]seconds`` into milliseconds, rounding half away from zero."""
    fields = reverse(split(duration, ":"))
    minutes, hours = (zeroifnull(get(fields, index).cast("bigint")) for index in (1, 2))
    return (get(fields, 0).cast("decimal(13,3)") * 1000).cast("bigint") + (
        hours * 60 + minutes
    ) * 60_000


def stop_duration_ms(text: Column) -> Column:
    """Parse a pit lane time (``22.345``, ``1:02.345`` or plain seconds) into milliseconds. Hours are not supported."""
    # Fast path: nearly all durations have the form ss.SSS, so removing the decimal point gives milliseconds.
    return when(
        text.rlike(r"^\d\d\.\d{3}\z"), replace(text, lit(".")).cast("bigint")
    ).otherwise(
        _parse_duration_ms(
            coalesce(
                regexp_extract_or_null(text, STOP_DURATION_PATTERN),
                plain_decimal(text, "string"),
            )
        )
    )


def finish_kind(text: Column) -> Column:
    """Classify a finish cell as an ``absolute`` time, laps behind (``lapped``), a ``gap`` or a ``status``.

    Laps are checked before gaps, since ``+1 Lap`` would also match as a one-second gap.
    """
    return (
        when(text.rlike(RACE_TIME_PATTERN), "absolute")
        .when(text.rlike(LAPS_BEHIND_PATTERN), "lapped")
        .when(text.rlike(TIME_GAP_PATTERN), "gap")
        .when(text != "", "status")
    )


def parse_finish_time_ms(text: Column, kind: Column) -> Column:
    """Parse a finish cell's race time or gap into milliseconds, depending on its ``kind``."""
    return _parse_duration_ms(
        when(kind == "absolute", regexp_extract(text, RACE_TIME_PATTERN, 1)).when(
            kind == "gap", regexp_extract(text, TIME_GAP_PATTERN, 1)
        )
    )


def laps_behind(text: Column) -> Column:
    """Extract the number of laps behind, such as 2 from ``+2 laps``."""
    return regexp_extract_or_null(text, LAPS_BEHIND_PATTERN).cast("int")


def utc_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month in UTC, regardless of the session time zone."""
    utc_date = date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
    return trunc(utc_date, "month")
