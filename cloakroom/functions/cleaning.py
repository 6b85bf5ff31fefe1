"""Normalize identifiers so that formatting variants of the same identifier get the same token."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters and the four information separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The width of the text templates that token services use.
TEXT_WIDTH = 20


def strip_whitespace(value: Column) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` removes only plain spaces."""
    # Fast path: btrim is slow with this many trim characters, and most values start and end with visible ASCII.
    is_trimmed = value.between("!", "~") & F.substring(value, -1, 1).between("!", "~")
    return F.when(is_trimmed, value).otherwise(F.btrim(value, F.lit(WHITESPACE)))


def empty_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def blank_to_null(value: Column) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return empty_to_null(strip_whitespace(value))


def clean_numeric_id(value: Column) -> Column:
    """Normalize an ``int`` value: strip whitespace, then remove every dash and ``.0`` (a spreadsheet artifact).

    The result stays a string to preserve leading zeros and is not validated as numeric.
    """
    without_dashes = F.replace(strip_whitespace(value), F.lit("-"))
    return empty_to_null(F.replace(without_dashes, F.lit(".0")))


def fixed_width(value: Column, width: int = TEXT_WIDTH) -> Column:
    """Normalize a ``str`` value: strip whitespace, then space-pad or truncate to exactly ``width`` code points."""
    return F.rpad(blank_to_null(value), width, " ")


def clean(value: Column, dtype: str | Column) -> Column:
    """Normalize a value for tokenization, returning null if the result is empty.

    Pass ``dtype`` as a column when the rule varies by row.
    """
    text = value.cast("string")
    if isinstance(dtype, str):
        return {"int": clean_numeric_id, "str": fixed_width}.get(dtype, blank_to_null)(
            text
        )
    return (
        F.when(dtype == "int", clean_numeric_id(text))
        .when(dtype == "str", fixed_width(text))
        .otherwise(blank_to_null(text))
    )


def token_text(token: Column) -> Column:
    """Cast a token to the string providers expect, without trimming or cleaning. Integers become decimal digits."""
    return token.cast("string")
