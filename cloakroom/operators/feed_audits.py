"""Checks on feeds before they are tokenized. None of the reports holds a field's content."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import strip_whitespace
from cloakroom.functions.delimited import field_count, is_unwritable
from cloakroom.functions.evaluation import evaluate_once
from cloakroom.keys import REQUEST_KEY
from cloakroom.operators.feeds import Feeds
from cloakroom.operators.lookup import find_hot_keys, lookup_join, sample_for_skew

# Nine digits, unbroken or grouped 3-2-4, that are not part of a longer number.
_SSN_PATTERN = r"(?<![0-9])[0-9]{3}(?:[0-9]{6}|-[0-9]{2}-[0-9]{4})(?![0-9])"


def audit_rule_bindings(feeds: Feeds) -> DataFrame:
    """Every configured rule with the width of its file and whether it binds to a field."""
    rules = feeds.layout.select("file_id", "width", F.inline("rules"))
    return rules.select(
        "file_id", "rule_no", "col_position", "tokengroup", "width", "verdict"
    )


def malformed_lines(feeds: Feeds) -> DataFrame:
    """The lines that are too wide, unwritable or short, with their ``raw_line`` for a quarantine."""
    count = F.col("field_count")
    width = F.col("width")
    problem = (
        F.when(count > width, "too_wide")
        .when(
            is_unwritable(F.col("line"))
            & is_unwritable(F.replace("line", "delimiter")),
            "control_character",
        )
        .when(count < width, "short")
    )
    return (
        feeds.rows()
        .withColumn(
            "field_count", evaluate_once(field_count(F.col("line"), F.col("delimiter")))
        )
        .select(
            "file_id",
            "line_no",
            "field_count",
            "width",
            problem.alias("problem"),
            "raw_line",
        )
        .filter(F.col("problem").isNotNull())
    )


def profile_blank_columns(feeds: Feeds) -> DataFrame:
    """Per file and ruled position, the empty and the blank fields, and whether there is nothing else."""
    field = F.coalesce(F.get("fields", F.col("col_position") - 1), F.lit(""))
    return (
        feeds.rows()
        .select(
            "file_id",
            "width",
            "fields",
            F.explode(F.array_distinct("col_position")).alias("col_position"),
        )
        .filter(F.col("col_position").between(1, F.col("width")))
        .groupBy("file_id", "col_position")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(field == "").alias("null_fields"),
            F.count_if((field != "") & (strip_whitespace(field) == "")).alias(
                "blank_fields"
            ),
        )
        .withColumn(
            "all_blank",
            F.col("null_fields") + F.col("blank_fields") == F.col("row_count"),
        )
    )


def distinct_requests(feeds: Feeds) -> DataFrame:
    """What a run would ask the provider, with the number of fields and of files behind each value."""
    per_file = (
        feeds.accepted().sensitive_values().groupBy(*REQUEST_KEY, "file_id").count()
    )
    requests = per_file.groupBy("tokengroup", "tokentemplate", "data")
    return requests.agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("file_count")
    )


def find_leaks(feeds: Feeds, known_numbers: DataFrame) -> DataFrame:
    """Per file and position that no rule covers, how much of it quotes one of the ``known_numbers``."""
    [hot_keys] = find_hot_keys(
        _find_uncovered_numbers(replace(feeds, lines=sample_for_skew(feeds.lines))),
        ["number"],
    )
    known = known_numbers.toDF("number").distinct()
    return (
        lookup_join(
            _find_uncovered_numbers(feeds),
            known,
            ["number"],
            "left_semi",
            hot_keys=hot_keys,
        )
        .groupBy("file_id", "col_position")
        .agg(
            F.count_distinct("line_no").alias("leaking_rows"),
            F.count_distinct("number").alias("distinct_values"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def _find_uncovered_numbers(feeds: Feeds) -> DataFrame:
    position = F.col("index") + 1
    spellings = F.regexp_extract_all("field", F.lit(_SSN_PATTERN), 0)
    return (
        feeds.rows()
        .select(
            "file_id",
            "line_no",
            "col_position",
            F.posexplode("fields").alias("index", "field"),
        )
        .filter(
            (F.octet_length("field") >= 9)
            & (F.array_position("col_position", position) == 0)
        )
        .select(
            "file_id",
            "line_no",
            position.alias("col_position"),
            F.explode(spellings).alias("number"),
        )
        .withColumn("number", F.replace("number", F.lit("-")))
    )
