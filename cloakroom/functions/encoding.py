"""Decode raw byte lines into text."""

from __future__ import annotations

import codecs
import importlib
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import arrow_batch_udf

# Windows-1252 differs from Latin-1 only in this range; its five unassigned bytes fall back to Latin-1.
_CP1252_DIFF_BYTES = range(0x80, 0xA0)
_LATIN_1_CHARS = "".join(map(chr, _CP1252_DIFF_BYTES))
_WINDOWS_1252_CHARS = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in _CP1252_DIFF_BYTES
)
# Match complete UTF-16 code units with no unpaired surrogates. Applied to the bytes decoded as Latin-1.
_VALID_ENCODING_PATTERNS = {
    "utf-16-le": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "utf-16-be": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}
_UNASSIGNED = "\ufffe"


def is_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def is_ascii(raw: Column) -> Column:
    return is_utf8(raw) & (F.length(raw.cast("string")) == F.octet_length(raw))


def strip_bom(raw: Column, is_first_line: Column) -> Column:
    """Strip the UTF-8 byte-order mark (BOM), if present, from a file's first line."""
    has_bom = is_first_line & F.startswith(raw, F.lit(codecs.BOM_UTF8))
    return F.when(
        has_bom, F.substr(raw, F.lit(len(codecs.BOM_UTF8) + 1), F.octet_length(raw))
    ).otherwise(raw)


def line_content(raw: Column, is_first_line: Column) -> Column:
    """Strip one trailing CR from a raw line, and the UTF-8 BOM if it is the file's first line."""
    bom_length = len(codecs.BOM_UTF8)
    prefix_length = F.when(
        is_first_line & (F.substring(raw, 1, bom_length) == F.lit(codecs.BOM_UTF8)),
        bom_length,
    ).otherwise(0)
    suffix_length = (F.substring(raw, -1, 1) == F.lit(b"\r")).cast("int")
    return F.substring(
        raw, prefix_length + 1, F.octet_length(raw) - prefix_length - suffix_length
    )


def decode_windows_1252(raw: Column) -> Column:
    """Decode Windows-1252, which Spark does not support. ``translate`` is slow, so it runs only where needed."""
    latin_1 = F.decode(raw, "ISO-8859-1")
    remapped = F.translate(latin_1, _LATIN_1_CHARS, _WINDOWS_1252_CHARS)
    return F.when(latin_1.rlike(r"[\x80-\x9F]"), remapped).otherwise(latin_1)


def decode_line(raw: Column, use_fallback: Column) -> Column:
    """Decode as UTF-8, or as Windows-1252 when ``use_fallback`` is true."""
    return F.when(use_fallback & ~is_ascii(raw), decode_windows_1252(raw)).otherwise(
        raw.cast("string")
    )


def as_utf8(raw: Column, encoding: Column, encodings: Collection[str]) -> Column:
    """Transcode lines whose ``encoding`` is in ``encodings`` to UTF-8 (null if invalid); leave others unchanged.

    UTF-8, UTF-16 and single-byte code pages are decoded in the JVM. Other encodings fall back to a Python UDF.
    """
    converted, udf_encodings = raw, []
    for name in sorted(encodings):
        text = _decode_natively(raw, codecs.lookup(name))
        if text is None:
            udf_encodings.append(name)
        else:
            converted = F.when(encoding == name, text.cast("binary")).otherwise(
                converted
            )
    if not udf_encodings:
        return converted
    needs_udf = encoding.isin(udf_encodings)
    return F.when(
        needs_udf,
        arrow_batch_udf(_transcode_to_utf8, "binary")(F.when(needs_udf, raw), encoding),
    ).otherwise(converted)


def _decode_natively(raw: Column, codec: codecs.CodecInfo) -> Column | None:
    latin_1 = F.decode(raw, "ISO-8859-1")
    if codec.name in ("ascii", "utf-8"):
        return F.when(
            is_ascii(raw) if codec.name == "ascii" else is_utf8(raw), raw.cast("string")
        )
    if codec.name == "cp1252":
        return decode_windows_1252(raw)
    if codec.name in _VALID_ENCODING_PATTERNS:
        return F.when(
            latin_1.rlike(_VALID_ENCODING_PATTERNS[codec.name]),
            F.decode(raw, f"UTF-16{codec.name[-2:].upper()}"),
        )
    decoding_table = getattr(
        importlib.import_module(codec.incrementaldecoder.__module__),
        "decoding_table",
        None,
    )
    if decoding_table is None:
        return latin_1 if codec.name == "iso8859-1" else None
    replacements = {
        chr(byte): character
        for byte, character in enumerate(decoding_table)
        if character != chr(byte)
    }
    text = F.translate(latin_1, "".join(replacements), "".join(replacements.values()))
    return (
        F.when(~text.contains(_UNASSIGNED), text)
        if _UNASSIGNED in decoding_table
        else text
    )


def _transcode_to_utf8(line: bytes | None, encoding: str) -> bytes | None:
    try:
        return line and line.decode(encoding).encode()
    except UnicodeError:
        return None
