"""Legacy parsing rules. Their known bugs are preserved to reproduce previously published figures.

- The decimal point is stripped from points, so ``12.5`` parses as 125.
- The colon after the hours is optional, so ``25:27.325`` parses as 2 h 5 min 27.325 s.
- A gap's seconds are truncated to three characters, so ``+20.886`` is 20 s and ``+5.678`` is 5.6 s.
- Any text containing ``lap`` counts as lapped, even ``Collapsed suspension``, while ``+1 Lap`` is the status ``1Lap``.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    regexp_replace,
    size,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
    zeroifnull,
)

from lapledger.functions.numbers import plain_decimal, whole_number
from lapledger.functions.text import regexp_extract_or_null, null_if_empty

# Legacy patterns for points footnotes and race times.
POINTS_FOOTNOTE_PATTERN = r" \d| \[ p \]$"
LEGACY_TIME_PATTERN = r"^(\d{1,2})?:?(\d{1,2}):(\d{2})\.(\d{3})"


class LegacyFinish(NamedTuple):
    """A finish cell parsed with the legacy rules. A race time or gap is ``whole_seconds`` plus ``rest_ms``."""

    kind: Column
    whole_seconds: Column
    rest_ms: Column
    status: Column


def legacy_points(text: Column) -> Column:
    """Parse points as an integer. Return 0 for null or empty input, and null if non-digits remain after cleaning."""
    cleaned = trim(
        regexp_replace(
            coalesce(null_if_empty(text), lit("0")), POINTS_FOOTNOTE_PATTERN, ""
        )
    )
    return regexp_extract_or_null(translate(cleaned, ".", ""), r"^(\d{1,9})\z").cast(
        "int"
    )


def parse_legacy_finish(text: Column) -> LegacyFinish:
    """Parse a finish cell with the legacy rules. ``kind`` takes the same values as ``times.finish_kind``."""
    is_race_time = text.rlike(LEGACY_TIME_PATTERN)
    has_plus = text.contains("+")
    hours, minutes, seconds, millis = (
        regexp_extract_or_null(text, LEGACY_TIME_PATTERN, group).cast("bigint")
        for group in range(1, 5)
    )

    cleaned = translate(btrim(text, lit("+")), " ", "")
    fields = split(cleaned, ":")
    gap_minutes = (
        when(size(fields) == 1, 0)
        .otherwise(whole_number(get(fields, 0)))
        .cast("bigint")
    )
    gap_seconds = plain_decimal(
        substring(substring_index(cleaned, ":", -1), 1, 3), "decimal(6,3)"
    )

    kind = (
        when(is_race_time, "absolute")
        .when(text.contains("lap") | (has_plus & (size(fields) > 2)), "lapped")
        .when(has_plus & gap_minutes.isNotNull() & gap_seconds.isNotNull(), "gap")
        .when(text != "", "status")
    )
    return LegacyFinish(
        kind=kind,
        whole_seconds=when(
            is_race_time, (zeroifnull(hours) * 60 + minutes) * 60 + seconds
        ).otherwise(gap_minutes * 60),
        rest_ms=when(is_race_time, millis).otherwise(
            (gap_seconds * 1000).cast("bigint")
        ),
        status=when(kind == "status", when(has_plus, cleaned).otherwise(text)),
    )
