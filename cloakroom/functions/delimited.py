"""Split and join lines of unquoted delimited text.

Spark's CSV source trims values, adds quotes and drops extra fields, any of which could alter a token or mask a
malformed file. Lines are therefore split and joined as plain text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The field separator of tokenized files and pair files.
SEPARATOR = "\x01"


def occurrences(text: Column, substring: Column | str) -> Column:
    """Count non-overlapping occurrences of ``substring`` in ``text``; an empty substring yields 0."""
    substring = F.lit(substring)
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, substring))
    return (removed_bytes / F.greatest(F.octet_length(substring), F.lit(1))).cast("int")


def field_count(line: Column, delimiter: Column | str) -> Column:
    return occurrences(line, delimiter) + 1


def delimiter_pattern(delimiter: Column) -> Column:
    """Escape a delimiter so that ``split`` matches it literally.

    Backslashes are used rather than ``\\Q``: Java splits on one escaped character without compiling a regex.
    """
    return F.when(delimiter == "", "(?!)").otherwise(
        F.regexp_replace(delimiter, r"(\p{Punct})", r"\\$1")
    )


def join_fields(fields: Column, separator: str = SEPARATOR) -> Column:
    """Join an array of fields into a line. Nulls become empty fields to preserve field positions."""
    return F.array_join(fields, separator, null_replacement="")


def has_line_break(text: Column) -> Column:
    return text.contains("\r") | text.contains("\n")


def is_unwritable(field: Column) -> Column:
    """Check whether a value contains the separator or a line break, which would corrupt unquoted output."""
    return field.contains(SEPARATOR) | has_line_break(field)


def report_line(values: Iterable[Column]) -> Column:
    """Build an unquoted comma-separated line, escaping slash, comma, CR and LF with a forward slash."""
    escaped = [
        F.regexp_replace(value.cast("string"), "([/,\r\n])", "/$1") for value in values
    ]
    return join_fields(F.array(*escaped), ",")
