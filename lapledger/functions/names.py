"""Normalizes free-text names for matching."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

# No character outside the Basic Multilingual Plane decomposes canonically to a Latin letter.
_BMP_CODE_POINTS = range(0x10000)


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map A-Z, and characters whose canonical decomposition starts with an ASCII letter, to the lowercase letter."""
    characters = [
        *string.ascii_uppercase,
        *filter(unicodedata.decomposition, map(chr, _BMP_CODE_POINTS)),
    ]
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    return {
        character: base.lower()
        for character, base in bases.items()
        if base in string.ascii_letters
    }


def name_form(name: Column) -> Column:
    """Normalize a name to the letters a-z, so that matching ignores case, accents, whitespace and punctuation."""
    letter_map = _build_base_letter_map()
    return regexp_replace(
        translate(name, "".join(letter_map), "".join(letter_map.values())),
        "[^a-z]+",
        "",
    )
