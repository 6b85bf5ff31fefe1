"""Tokenize identifiers embedded in free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import clean
from cloakroom.functions.names import get_columns, named
from cloakroom.operators.lookup import lookup_join
from cloakroom.providers.base import TokenProvider, build_requests
from cloakroom.rules import TOKENIZE, Rule
from cloakroom.storage import Location

# Nine digits, contiguous or grouped 3-2-4, that are not part of a longer number.
SSN_PATTERN = "(?<![0-9])(?:[0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])"


class UntokenizedMentionsError(RuntimeError):
    """Raised when a matched value receives no token and would remain in plaintext."""


def replace_mentions(
    df: DataFrame, rule: Rule, provider: TokenProvider, pattern: str, scratch: Location
) -> DataFrame:
    """Replace each match of ``pattern`` in the rule's column with its token, and add the match count as ``replaced``.

    Matches are cleaned like column values, so they get the same tokens as in a dedicated column. Only distinct matches
    are sent to the provider, never the surrounding text. Rows without a match are not shuffled.
    """
    text = named(rule.column)
    has_mention = F.coalesce(text.rlike(pattern), F.lit(False))
    matched_df = scratch.pin(
        df.filter(has_mention).withColumn("_row", F.monotonically_increasing_id())
    )
    matches = matched_df.select(
        "_row",
        F.posexplode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias(
            "place", "data"
        ),
    )
    mentions = matches.withColumn("data", clean(F.col("data"), rule.dtype))

    requests = build_requests(mentions.select("data").distinct(), rule)
    lookup_df, entry_count = scratch.pin_counted(
        provider.resolve(requests, TOKENIZE).select("data", "token")
    )
    if untokenized_count := lookup_df.filter(F.col("token").isNull()).count():
        raise UntokenizedMentionsError(
            f"{untokenized_count} values mentioned in {rule.column} got no token"
        )
    ordered_tokens = F.array_sort(F.collect_list(F.struct("place", "token")))["token"]
    tokens = (
        lookup_join(mentions, lookup_df, ["data"], max_entries=entry_count)
        .groupBy("_row")
        .agg(ordered_tokens.alias("_tokens"))
    )

    segments = F.zip_with(
        F.split(text, pattern),
        "_tokens",
        lambda prefix, token: F.concat_ws("", prefix, token),
    )
    updates = {rule.column: F.array_join(segments, ""), "replaced": F.size("_tokens")}
    unmatched_df = df.filter(~has_mention).withColumn("replaced", F.lit(0))
    return (
        matched_df.join(tokens, "_row")
        .withColumns(updates)
        .select(*get_columns(unmatched_df))
        .union(unmatched_df)
    )
