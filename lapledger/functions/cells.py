"""Cleans the position and points cells of race results, which often contain footnote markers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from lapledger.functions.text import regexp_extract_or_null, null_if_empty

# Patterns for a position followed by a footnote number, and for the leading number of a points cell.
DSQ_WITH_FOOTNOTE_PATTERN = r"^(DSQ)\s\d"
POSITION_WITH_FOOTNOTE_PATTERN = r"(?<!\d)(\d++)\s\d"
LEADING_NUMBER_PATTERN = r"^\s*(\d+(?:\.\d+)?)"


def clean_position(text: Column) -> Column:
    """Strip footnotes (``3 1`` to ``3``, ``DSQ 2`` to ``DSQ``). Empty strings become null; other text is unchanged."""
    return coalesce(
        regexp_extract_or_null(text, DSQ_WITH_FOOTNOTE_PATTERN),
        regexp_extract_or_null(text, POSITION_WITH_FOOTNOTE_PATTERN),
        null_if_empty(text),
    )


def clean_points(text: Column) -> Column:
    """Parse the leading number, including half points. Return 0 for null or empty input, and null for other text."""
    return regexp_extract_or_null(
        coalesce(null_if_empty(text), lit("0")), LEADING_NUMBER_PATTERN
    ).try_cast("decimal(6,2)")
