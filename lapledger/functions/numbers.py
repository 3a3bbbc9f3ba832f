"""Strict parsers for numeric strings. Unlike a cast, they reject ``nan``, ``1e3`` and ``1d``."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, when

WHOLE_NUMBER_PATTERN = r"^ *\d{1,9}(?:\.0*)? *\z"
SIGNED_INTEGER_PATTERN = r"^ *[+-]?\d{1,9} *\z"
PLAIN_DECIMAL_PATTERN = r"^ *[+-]?\d{1,9}(?:\.\d*)? *\z"


def whole_number(text: Column) -> Column:
    """Parse an unsigned whole number such as ``07`` or ``44.0`` as an integer. Return null for other text."""
    return when(
        text.rlike(WHOLE_NUMBER_PATTERN), substring_index(trim(text), ".", 1)
    ).cast("int")


def plain_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal such as ``22``, ``-1`` or ``9.876`` as ``data_type``. Return null for other text."""
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), trim(text)).cast(data_type)
