"""Detect the character set of files from their byte statistics.

Unicode encodings can be identified by their structure. Legacy code pages cannot, so each pair of code page and
language is scored with a naive Bayes model of a file's non-ASCII bytes. The model combines each byte's frequency
in that language with the likelihood of the transition from the previous byte.
"""

from __future__ import annotations

import codecs
import math
import unicodedata
from collections import Counter
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakroom.functions.delimited import occurrences
from cloakroom.functions.encoding import is_ascii, is_utf8
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.ordering import add_running_totals
from cloakroom.session import local_table
from cloakroom.storage import checkpoint, checkpoint_with_count

DEFAULT_CODE_PAGE = "windows-1252"

# Check UTF-32 first, because the UTF-32LE byte-order mark (BOM) starts with the UTF-16LE one.
_BYTE_ORDER_MARKS = {
    "utf-32le": codecs.BOM_UTF32_LE,
    "utf-32be": codecs.BOM_UTF32_BE,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}
WIDE_CHARSETS = frozenset(_BYTE_ORDER_MARKS)

# Maps code pages to the non-ASCII letters of each language they encode, in roughly descending frequency.
_ALPHABETS = {
    ("windows-1252", "cp850", "macintosh"): (
        "éèàêçôîùâûëïœ",
        "üäöß",
        "óíáéñúü",
        "ãçéáíóêõúâàô",
        "àèùòéì",
        "åäöøæé",
        "éüöäñáíóèçøåßúšžœëãôæ",
    ),
    ("windows-1250", "iso-8859-2", "cp852"): (
        "íáěéýřčžšůúňťďľôä",
        "łęąóżśćńź",
        "éáöőóíüúű",
        "ăîţşâ",
        "čšžćđ",
    ),
    ("windows-1251", "koi8-r", "cp866", "iso-8859-5"): (
        "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфъё",
        "оаніивтерсклудмпязьбгчхйцжюшїєщфґ",
    ),
    ("windows-1253",): ("αοτιενρσκπυμληςάίόέδγήωχθύφώβξζψ",),
    ("windows-1254",): ("ıüşçğöâİ",),
    ("windows-1255",): ("יוהלארתבמשנעםדקחפסכגטצןזךףץ",),
    ("windows-1256",): ("اليمونرتبةعدسفهكقأحجشطصىخإضزثذغئءظؤآ",),
    ("windows-1257",): ("ėšųžąįūčę", "āīēšūņļžķģč", "äõüöšž"),
}

# Maps double-byte code pages to the lead byte ranges of their common characters and to their trail byte range.
# The lead byte ranges are about equally frequent (kana and kanji for Japanese).
_DOUBLE_BYTE = {
    "shift_jis": ([range(0x81, 0x84), range(0x88, 0x99)], range(0x40, 0xFD)),
    "euc-jp": ([range(0xA4, 0xA6), range(0xB0, 0xD0)], range(0xA1, 0xFF)),
    "euc-kr": ([range(0xB0, 0xC9)], range(0xA1, 0xFF)),
    "gbk": ([range(0xB0, 0xD8)], range(0xA1, 0xFF)),
    "big5": ([range(0xA4, 0xC7)], [*range(0x40, 0x7F), *range(0xA1, 0xFF)]),
}

# Character classes: lowercase or caseless letter ("a", "x"), uppercase letter ("A", "X") and non-letter (".").
_LATIN = "aA"
_OTHER_SCRIPT = "xX"
_NO_LETTER = "."
_COMMON_SYMBOLS = "\xa0€£§°«»‘’“”„–—…©®™¿¡№"
_DEFAULT_CODE_PAGE_BONUS = 2.0
# Bytes are not independent, so cap the number that can increase confidence.
_MAX_EVIDENCE = 50


def detect_charsets(
    lines: DataFrame,
    code_pages: Collection[str] | None = None,
    *,
    strict_utf8: bool = False,
) -> DataFrame:
    """Return the most likely ``charset`` (a Python codec name) and a ``confidence`` from 0 to 1 per ``file_id``.

    A mostly valid UTF-8 file is reported as UTF-8, with the fraction of valid non-ASCII lines as its confidence.
    With ``strict_utf8``, a single invalid line makes such a file Windows-1252 instead, with a confidence of 0.
    Pass ``code_pages`` to restrict the legacy candidates to those senders use, which helps on small samples.
    """
    raw = F.col("raw_line")
    file_stats = lines.groupBy("file_id").agg(
        F.min_by(F.substring(raw, 1, len(codecs.BOM_UTF32)), "line_no").alias(
            "opening"
        ),
        F.sum(F.octet_length(raw)).alias("bytes"),
        F.sum(occurrences(raw.cast("string"), "\0")).alias("zeros"),
        F.avg(raw.cast("string").contains("\0").cast("int")).alias("lines_with_zeros"),
        F.count_if(~is_ascii(raw)).alias("non_ascii"),
        F.count_if(~is_utf8(raw)).alias("invalid"),
    )
    files, file_count = checkpoint_with_count(file_stats)

    def build_prediction(charset: Column | str, confidence: Column | float) -> Column:
        return F.struct(
            F.lit(charset).alias("charset"), F.lit(confidence).alias("confidence")
        )

    bom_charset = F.coalesce(
        *[
            F.when(F.startswith("opening", F.lit(bom)), name)
            for name, bom in _BYTE_ORDER_MARKS.items()
        ]
    )
    zero_ratio = F.try_divide("zeros", "bytes")
    # In UTF-16, every ASCII character, including line endings, has a zero as one of its two bytes.
    is_utf16 = (zero_ratio > 0.05) | (
        (F.col("lines_with_zeros") > 0.6) & (F.col("zeros") > 2)
    )
    valid_ratio = 1 - F.try_divide("invalid", "non_ascii")
    prediction = (
        F.when(bom_charset.isNotNull(), build_prediction(bom_charset, 1.0))
        .when(
            is_utf16,
            build_prediction(
                F.col("byte_order"), F.least(0.5 + zero_ratio, F.lit(0.99))
            ),
        )
        .when(F.col("non_ascii") == 0, build_prediction("ascii", 1.0))
        .when(
            (valid_ratio > 0.5) & (F.col("invalid") > 0) & strict_utf8,
            build_prediction(DEFAULT_CODE_PAGE, 0.0),
        )
        .when(
            valid_ratio > 0.5,
            build_prediction("utf-8", valid_ratio * (1 - F.pow(0.1, "non_ascii"))),
        )
        .otherwise(build_prediction(F.col("charset"), F.col("confidence")))
    )

    def filter_lines(file_condition: Column) -> DataFrame:
        return lookup_join(
            lines,
            files.filter(file_condition).select("file_id"),
            ["file_id"],
            "left_semi",
            max_entries=file_count,
        )

    byte_orders = _detect_utf16_byte_orders(
        filter_lines(bom_charset.isNull() & is_utf16)
    )
    legacy_charsets = _detect_code_pages(
        filter_lines(bom_charset.isNull() & ~is_utf16).filter(~is_utf8(raw)), code_pages
    )
    joined = files.join(byte_orders, "file_id", "left").join(
        legacy_charsets, "file_id", "left"
    )
    predictions = joined.select("file_id", prediction.alias("best")).select(
        "file_id", "best.*"
    )
    return predictions.withColumn("confidence", F.round("confidence", 4))


def _detect_utf16_byte_orders(lines: DataFrame) -> DataFrame:
    """Detect each file's ``byte_order``: big-endian if most of its zero bytes are at even offsets."""
    text = F.decode("raw_line", "ISO-8859-1")
    even_zeros = occurrences(F.regexp_replace(text, "(?s)(.).?", "$1"), "\0")
    even_minus_odd = 2 * even_zeros - occurrences(text, "\0")
    line_stats = lines.select(
        "file_id",
        "line_no",
        even_minus_odd.alias("lead"),
        (F.octet_length("raw_line") + 1).alias("length"),
    )
    # A range sort scans its input twice. Checkpoint so it rereads four numbers per UTF-16 line, not every file's text.
    with_offsets = add_running_totals(
        checkpoint(line_stats), ["file_id"], ["line_no"], offset=F.col("length")
    )
    total_even_minus_odd = F.sum(F.col("lead") * (1 - 2 * (F.col("offset") % 2)))
    return with_offsets.groupBy("file_id").agg(
        F.when(total_even_minus_odd > 0, "utf-16be")
        .otherwise("utf-16le")
        .alias("byte_order")
    )


def _detect_code_pages(
    lines: DataFrame, code_pages: Collection[str] | None
) -> DataFrame:
    """Return each file's most likely legacy ``charset``, with its posterior probability as ``confidence``."""
    models = _build_byte_models(lines.sparkSession)
    if code_pages is not None:
        models = models.filter(F.col("charset").isin(DEFAULT_CODE_PAGE, *code_pages))
    # Count byte bigrams that contain a non-ASCII byte; a file has at most 256 squared distinct bigrams.
    text = F.concat(F.lit(" "), F.decode("raw_line", "ISO-8859-1"))
    bigrams = F.regexp_extract_all(
        text, F.lit(r"(?s)(?=(.[\x80-\xFF]|[\x80-\xFF].))"), 1
    )
    bigram_counts = (
        lines.select("file_id", F.explode(bigrams).alias("pair"))
        .groupBy("file_id", "pair")
        .count()
    )
    prev_byte_classes = models.select(
        F.col("byte").alias("byte_before"), "model", F.col("kind").alias("kind_before")
    )
    joined = (
        bigram_counts.withColumns(
            {"byte_before": F.ascii("pair"), "byte": F.ascii(F.substring("pair", 2, 1))}
        )
        .join(models, "byte")
        .join(prev_byte_classes, ["byte_before", "model"])
    )
    scores = joined.groupBy("file_id", "model", "charset").agg(
        F.sum(F.col("count") * (F.col("weight") + _transition_log_odds())).alias(
            "score"
        ),
        F.sum(F.when(F.col("byte") >= 0x80, F.col("count"))).alias("evidence"),
    )

    default_bonus = F.when(
        F.col("charset") == DEFAULT_CODE_PAGE, _DEFAULT_CODE_PAGE_BONUS
    ).otherwise(0)
    score = (
        F.col("score") * F.least(F.lit(1), _MAX_EVIDENCE / F.col("evidence"))
        + default_bonus
    )
    charset_scores = scores.groupBy("file_id", "charset").agg(
        F.max(score).alias("score"), F.min("model").alias("model")
    )
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("file_id")))
    return (
        charset_scores.withColumn("odds", odds)
        .groupBy("file_id")
        .agg(
            F.min_by("charset", F.struct(-F.round("odds", 9), "model")).alias(
                "charset"
            ),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )


def _transition_log_odds() -> Column:
    """Return the log-odds of a character transition; a wrong code page mixes scripts and cases within words."""
    prev_class = F.col("kind_before")
    char_class = F.col("kind")
    both_letters = (prev_class != _NO_LETTER) & (char_class != _NO_LETTER)
    both_accented = (F.least("byte", "byte_before") >= 0x80) & char_class.isin(*_LATIN)
    return (
        F.when(
            both_letters & (F.lower(prev_class) != F.lower(char_class)),
            F.col("mixed_scripts"),
        )
        .when(
            both_letters
            & (prev_class == F.lower(prev_class))
            & (char_class != F.lower(char_class)),
            -4.0,
        )
        .when(both_letters & both_accented, -2.0)
        .otherwise(0.0)
    )


def _build_byte_models(spark: SparkSession) -> DataFrame:
    """Build the ``kind`` and ``weight`` (log-probability among non-ASCII bytes) of each ``model`` and ``byte``."""
    models = [
        _build_single_byte_model(code_page, letters)
        for code_pages, alphabets in _ALPHABETS.items()
        for code_page in code_pages
        for letters in alphabets
    ]
    models += [
        _build_double_byte_model(code_page, *ranges)
        for code_page, ranges in _DOUBLE_BYTE.items()
    ]
    rows = [
        {
            **entry,
            "model": model_id,
            "byte": byte,
            "weight": math.log(entry["share"]) if byte >= 0x80 else 0.0,
        }
        for model_id, model in enumerate(models)
        for byte, entry in enumerate(model)
    ]
    schema = "byte int, model int, charset string, kind string, weight double, mixed_scripts double"
    return local_table(spark, rows, schema)


def _build_single_byte_model(code_page: str, letters: str) -> Iterator[dict]:
    frequencies = _letter_frequencies(letters)
    for character in bytes(range(256)).decode(code_page, "replace"):
        smoothing = (
            0.005
            if character in _COMMON_SYMBOLS
            else 0.0005 if character.isalpha() else 0.00005
        )
        yield {
            "charset": code_page,
            "kind": _classify_character(character),
            "share": frequencies[character] + smoothing,
            "mixed_scripts": -5.0,
        }


def _build_double_byte_model(
    code_page: str, lead_ranges: Sequence[range], trail_bytes: Sequence[int]
) -> Iterator[dict]:
    # Apparent script changes are normal when a trail byte can be an ASCII letter, so penalize them less.
    mixed_script_penalty = -1.5 if ord("a") in trail_bytes else -5.0
    for byte in range(256):
        lead_probability = sum(
            (byte in lead_range) / len(lead_range) for lead_range in lead_ranges
        ) / len(lead_ranges)
        probability = (
            lead_probability + (byte in trail_bytes) / len(trail_bytes)
        ) / 2 + 0.00005
        char_class = _classify_character(chr(byte)) if byte < 0x80 else _OTHER_SCRIPT[0]
        yield {
            "charset": code_page,
            "kind": char_class,
            "share": probability,
            "mixed_scripts": mixed_script_penalty,
        }


def _letter_frequencies(letters: str) -> Counter[str]:
    """Estimate letter frequencies that decrease with rank, assigning 10% of each to the uppercase form."""
    weights = [1 / (rank + 3) for rank in range(len(letters))]
    frequencies: Counter[str] = Counter()
    for letter, weight in zip(letters, weights):
        frequencies[letter] += 0.9 * weight / sum(weights)
        frequencies[letter.upper()] += 0.1 * weight / sum(weights)
    return frequencies


def _classify_character(character: str) -> str:
    if not character.isalpha():
        return _NO_LETTER
    return (
        _LATIN if unicodedata.name(character).startswith("LATIN") else _OTHER_SCRIPT
    )[character.isupper()]
