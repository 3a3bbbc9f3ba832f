"""Strict parsing of JSON bodies."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

from lapledger.functions.sharing import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Random sentinel key. It is generated after the bodies were stored, so it cannot collide with their content.
_END_MARKER = f"end_{uuid.uuid4().hex}"


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct matching ``schema``, or return null unless it is exactly one valid JSON object.

    Missing or mistyped fields and elements become null. On its own, ``from_json`` returns partial results for a
    truncated body and ignores trailing text. To detect both, the body is wrapped in an array, whose second element
    is the end marker only if the body is a single complete value.
    """
    wrapped = concat(
        lit(f'{{"{_END_MARKER}":['), text, lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    parsed_markers = from_json(
        wrapped,
        f"{_END_MARKER} array<struct<{_END_MARKER}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    # from_json drops a whole array if one element has the wrong type, whereas a variant is cast element by element.
    variant_body = try_variant_get(try_parse_json(text), "$", f"struct<{schema}>")

    def is_complete(parsed: Column) -> Column:
        return (
            get(parsed[_END_MARKER], 1)[_END_MARKER]
            & get(parsed[_END_MARKER], 0).isNotNull()
        )

    def extract_valid_body(parsed: Column) -> Column:
        # A corrupt record means a syntax error or a type mismatch. Only corrupt records need the extra parsing passes.
        body = get(parsed[_END_MARKER], 0).dropFields(_END_MARKER)
        fallback = when(
            is_complete(parsed_markers),
            coalesce(variant_body, body, from_json(lit("{}"), schema)),
        )
        return when(
            parsed["fault"].isNull(), when(is_complete(parsed), body)
        ).otherwise(fallback)

    wrapper_schema = (
        f"{_END_MARKER} array<struct<{schema}, {_END_MARKER}: boolean>>, fault string"
    )
    return evaluate_once(
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), extract_valid_body
    )
