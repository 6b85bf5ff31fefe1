"""Serialize and parse the JSON payloads exchanged with a token service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of items a token service accepts per request.
BATCH_ITEMS = 1000

_JSON_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def encode_items(items: Column) -> Column:
    """Serialize an array of structs to a JSON array of objects, including null fields."""
    return F.to_json(items, {"ignoreNullFields": "false"})


def decode_items(body: Column, *field_names: str) -> Column:
    """Parse a JSON array of objects into structs with the given string fields; return null for any other body.

    Unescaped control characters in strings are allowed because tokens may contain them. ``from_json`` accepts a
    single object as an array and ignores trailing text, so the body is parsed as ``[body, null]`` to detect both.
    """
    item_schema = ", ".join(f"{field_name}: string" for field_name in field_names)
    wrapped = F.concat(F.lit("["), body, F.lit(",null]"))
    parsed = F.from_json(wrapped, f"array<array<struct<{item_schema}>>>", _JSON_OPTIONS)

    def unwrap(wrapper: Column) -> Column:
        items = F.get(wrapper, 0)
        is_well_formed = (F.size(wrapper) == 2) & F.get(wrapper, 1).isNull()
        return F.when(
            is_well_formed & F.forall(items, lambda element: element.isNotNull()), items
        )

    # The one-element transform binds the parsed value to a variable, so the body is parsed only once.
    return F.transform(F.array(parsed), unwrap)[0]
