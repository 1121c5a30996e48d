"""Strict JSON decoding, typed access to the decoded fields, and JSON encoding."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Randomize the key so that a payload cannot forge the sentinel and close the JSON wrapper early.
SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


def parse_wrapped(payload: Column, fields: str) -> Column:
    """Parse a payload's declared top-level ``fields`` into a wrapper struct for :func:`unwrap_object`.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    and followed by a sentinel object, which is the second element only if there is no trailing content.
    """
    schema = f"{SENTINEL_FIELD} array<struct<{fields}, {SENTINEL_FIELD} boolean>>, broken string"
    return F.from_json(
        F.concat(
            F.lit(f'{{"{SENTINEL_FIELD}":['),
            payload,
            F.lit(f',{{"{SENTINEL_FIELD}":true}}]}}'),
        ),
        schema,
        STRICT_JSON_OPTIONS,
    )


def unwrap_object(parsed: Column) -> Column:
    """Return the fields as a struct, or null unless the payload was exactly one valid object matching the schema."""
    elements = parsed[SENTINEL_FIELD]
    is_valid = (
        parsed["broken"].isNull()
        & (F.size(elements) == 2)
        & F.get(elements, 1)[SENTINEL_FIELD]
    )
    return F.when(is_valid, F.get(elements, 0).dropFields(SENTINEL_FIELD))


def as_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null. A string-typed field would also accept ``12``."""
    # Strings are the only JSON values that can be cast to binary.
    return variant.try_cast("binary").cast("string")


def parse_digits_as_long(text: Column, max_digits: int | None = None) -> Column:
    """Parse a string of at most ``max_digits`` ASCII digits as a bigint. Return null on invalid input or overflow."""
    return F.when(
        text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast("bigint")
    )


def encode_object(*fields: Column | str) -> Column:
    """Serialize the given fields as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
