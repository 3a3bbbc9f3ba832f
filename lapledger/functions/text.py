"""General-purpose string expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, translate


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null if there is no match or the group is empty."""
    return null_if_empty(regexp_extract(text, pattern, group))
