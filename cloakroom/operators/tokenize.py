"""Tokenize the sensitive columns of a table, or add plaintext columns alongside its token columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import clean, token_text
from cloakroom.functions.evaluation import evaluate_once
from cloakroom.functions.names import get_columns, named
from cloakroom.operators.lookup import (
    find_hot_keys,
    select_hot_key_hashes,
    lookup_join,
    sample_for_skew,
)
from cloakroom.operators.tables import distinct_tokens
from cloakroom.providers.base import TokenProvider, build_requests
from cloakroom.rules import DETOKENIZE, TOKENIZE, Direction, Rule, validate_rules
from cloakroom.session import get_max_task_rows
from cloakroom.storage import Location, observe_metrics

TOKEN_SUFFIX = "_token"
CLEAR_SUFFIX = "_detoken"


def question(rule: Rule, direction: Direction) -> Column:
    """Return the provider lookup key: the cleaned value when tokenizing, or the unmodified token when detokenizing."""
    value = named(rule.column)
    return clean(value, rule.dtype) if direction == TOKENIZE else token_text(value)


@dataclass(frozen=True)
class TokenLookupTable:
    """Provider results for ``rules``. The first column of ``entries`` joins to ``key``; one column per rule follows."""

    rules: Sequence[Rule]
    key: Column
    entries: DataFrame
    size: int | None = None
    hot_keys: Sequence[int] = ()


@dataclass(frozen=True)
class ProviderResults:
    """The lookup tables holding a provider's results for one input table."""

    dictionaries: Sequence[TokenLookupTable]
    table_rows: int | None = None

    @classmethod
    def gather(
        cls,
        df: DataFrame,
        rules: Sequence[Rule],
        provider: TokenProvider,
        direction: Direction,
        scratch: Location,
    ) -> ProviderResults:
        """Resolve all rule columns from a single scan, which also yields the exact row count and hot keys.

        Attaching the results shuffles the table at most once: if several rules have too many results to broadcast,
        they are pre-joined into one lookup table keyed by each combination of values that occurs in a row.
        """
        validate_rules(rules, df.columns)
        lookup_keys = [question(rule, direction) for rule in rules]
        counts = (
            df.select(evaluate_once(F.array(*lookup_keys)).alias("questions"))
            .groupBy("questions")
            .count()
        )
        counts, observation = observe_metrics(counts, F.sum("count").alias("rows"))
        combinations = scratch.pin(
            counts.withColumn("combination", F.monotonically_increasing_id())
        )
        table_rows = observation.get["rows"] or 0
        max_rows = get_max_task_rows(df.sparkSession)

        exploded = combinations.select(
            "combination",
            "count",
            F.posexplode("questions").alias("key_no", "question"),
        )
        results, sizes = _resolve_distinct_values(
            exploded, rules, provider, direction, scratch
        )
        large_lookup_count = sum(size > max_rows for size in sizes)
        if large_lookup_count > 1:
            key_counts = combinations.withColumns(
                {"key_no": F.lit(0), "hash": F.xxhash64("questions")}
            )
            [hot_keys] = select_hot_key_hashes(key_counts, 1, max_rows // 2)
            entries = _results_by_combination(exploded, results, len(rules))
            return cls(
                [
                    TokenLookupTable(
                        rules, F.array(*lookup_keys), entries, hot_keys=hot_keys
                    )
                ],
                table_rows,
            )

        lookups = [
            TokenLookupTable(
                [rule],
                key,
                results.filter(F.col("key_no") == index).drop("key_no"),
                size,
            )
            for index, (rule, key, size) in enumerate(zip(rules, lookup_keys, sizes))
        ]
        if large_lookup_count:
            key_counts = exploded.groupBy(
                "key_no", F.xxhash64("question").alias("hash")
            ).agg(F.sum("count").alias("count"))
            hot_keys_per_rule = select_hot_key_hashes(
                key_counts, len(rules), max_rows // 2
            )
            lookups = [
                replace(lookup, hot_keys=hot_keys)
                for lookup, hot_keys in zip(lookups, hot_keys_per_rule)
            ]
        return cls(lookups, table_rows)

    @classmethod
    def planned(
        cls,
        df: DataFrame,
        rules: Sequence[Rule],
        provider: TokenProvider,
        direction: Direction,
    ) -> ProviderResults:
        """Build lazy lookup tables so that no plaintext is persisted. A service provider costs one scan per rule."""
        lookup_keys = [question(rule, direction) for rule in rules]
        hot_keys_per_rule = find_hot_keys(
            sample_for_skew(df), *[[key] for key in lookup_keys]
        )
        lookups = []
        for rule, key, hot_keys in zip(rules, lookup_keys, hot_keys_per_rule):
            entries = provider.dictionary(
                df.select(evaluate_once(key).alias(direction.question)), rule, direction
            )
            lookups.append(TokenLookupTable([rule], key, entries, hot_keys=hot_keys))
        return cls(lookups)

    def attach(self, df: DataFrame, suffix: str) -> DataFrame:
        """Join each rule's result onto ``df`` as ``<column><suffix>``."""
        rules = [rule for lookup in self.dictionaries for rule in lookup.rules]
        _check_no_column_conflicts(df, rules, suffix)
        result = df
        for lookup in self.dictionaries:
            keyed = result.withColumn("_question", lookup.key)
            entries = lookup.entries.toDF(
                "_question", *[rule.column + suffix for rule in lookup.rules]
            )
            result = lookup_join(
                keyed,
                entries,
                ["_question"],
                hot_keys=lookup.hot_keys,
                max_entries=lookup.size,
            )
        return result.select(
            *get_columns(df), *[named(rule.column + suffix) for rule in rules]
        )


def _resolve_distinct_values(
    exploded: DataFrame,
    rules: Sequence[Rule],
    provider: TokenProvider,
    direction: Direction,
    scratch: Location,
) -> tuple[DataFrame, list[int]]:
    """Resolve each distinct (``key_no``, ``question``); return the materialized results and their count per rule."""
    key_no = F.col("key_no")
    distinct_keys = (
        exploded.select(key_no, F.col("question").alias(direction.question))
        .dropna()
        .distinct()
    )
    requests = distinct_keys.withColumn(
        "domain", F.get(F.lit([rule.column for rule in rules]), key_no)
    )
    resolved = (
        resolve_stacked(requests, rules, provider, direction)
        .drop("domain")
        .toDF("key_no", "question", "answer")
    )
    sizes = F.array(*[F.count_if(key_no == index) for index in range(len(rules))])
    results, observation = observe_metrics(resolved, sizes.alias("sizes"))
    return scratch.pin(results), observation.get["sizes"]


def _results_by_combination(
    exploded: DataFrame, results: DataFrame, rule_count: int
) -> DataFrame:
    """Pivot to one row per value combination (except all-null): its lookup key array, then one result per rule."""

    def pivot_by_rule(column: str) -> list[Column]:
        return [
            F.max(F.when(F.col("key_no") == index, F.col(column)))
            for index in range(rule_count)
        ]

    joined = lookup_join(
        exploded.dropna(subset="question"), results, ["key_no", "question"]
    )
    return (
        joined.groupBy("combination")
        .agg(F.array(*pivot_by_rule("question")), *pivot_by_rule("answer"))
        .drop("combination")
    )


def attach_provider_results(
    df: DataFrame,
    rules: Sequence[Rule],
    provider: TokenProvider,
    direction: Direction,
    suffix: str,
) -> DataFrame:
    """Add the provider's result for each rule as ``<column><suffix>``, without adding, dropping or modifying rows.

    Each distinct value of a column is sent to the provider once. Nulls are never sent.
    """
    validate_rules(rules, df.columns)
    if not provider.answers_in_place:
        return ProviderResults.planned(df, rules, provider, direction).attach(
            df, suffix
        )
    _check_no_column_conflicts(df, rules, suffix)
    for rule in rules:
        df = _resolve_per_row(df, rule, provider, direction).toDF(
            *df.columns, rule.column + suffix
        )
    return df


def _check_no_column_conflicts(
    df: DataFrame, rules: Sequence[Rule], suffix: str
) -> None:
    if conflicts := [
        rule.column + suffix for rule in rules if rule.column + suffix in df.columns
    ]:
        raise ValueError(f"the table already has columns named {conflicts}")


def _resolve_per_row(
    df: DataFrame, rule: Rule, provider: TokenProvider, direction: Direction
) -> DataFrame:
    """Resolve one request per row, aliasing the input columns to avoid collisions with the request columns."""
    passthrough_columns = [
        column.alias(f"_{index}") for index, column in enumerate(get_columns(df))
    ]
    requests = build_requests(
        df.select(
            *passthrough_columns, question(rule, direction).alias(direction.question)
        ),
        rule,
    )
    return provider.resolve(requests, direction).select(
        *requests.columns[: len(passthrough_columns)], direction.answer
    )


def replace_with_tokens(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Overwrite each rule's column with its ``<column>_token`` column, then drop the latter."""
    token_columns = {rule.column: rule.column + TOKEN_SUFFIX for rule in rules}
    return df.withColumns(
        {column: named(source) for column, source in token_columns.items()}
    ).drop(*token_columns.values())


def unresolved_count(
    rules: Sequence[Rule], direction: Direction, suffix: str
) -> Column:
    """Count the non-null lookup keys in a row that have no provider result."""
    unresolved_flags = [
        question(rule, direction).isNotNull() & named(rule.column + suffix).isNull()
        for rule in rules
    ]
    return sum((flag.cast("int") for flag in unresolved_flags), F.lit(0))


def coverage(rules: Sequence[Rule], direction: Direction, suffix: str) -> list[Column]:
    """Return one aggregate per rule, named after its column, counting ``asked`` and ``answered`` values."""
    return [
        F.struct(
            F.count(question(rule, direction)).alias("asked"),
            F.count(named(rule.column + suffix)).alias("answered"),
        ).alias(rule.column)
        for rule in rules
    ]


def tokenize(
    df: DataFrame, rules: Sequence[Rule], provider: TokenProvider
) -> DataFrame:
    """Replace each rule's column with tokens. A value without a token becomes null and is never left in plaintext."""
    return replace_with_tokens(
        attach_provider_results(df, rules, provider, TOKENIZE, TOKEN_SUFFIX), rules
    )


def detokenize(
    df: DataFrame, rules: Sequence[Rule], provider: TokenProvider
) -> DataFrame:
    """Add ``<column>_detoken`` for each rule: the untrimmed plaintext value, or null if the token has none."""
    return attach_provider_results(df, rules, provider, DETOKENIZE, CLEAR_SUFFIX)


def rule_setting(rules: Sequence[Rule], setting: str) -> Column:
    """Look up a rule setting, such as ``tokengroup``, by the ``domain`` of an unpivoted row."""
    entries = [
        F.lit(part) for rule in rules for part in (rule.column, getattr(rule, setting))
    ]
    return F.create_map(*entries)[F.col("domain")]


def with_rule_settings(stacked: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``tokengroup`` and ``tokentemplate`` of each row's ``domain``."""
    # When group names match column names, using ``domain`` directly lets a vault join reuse the existing partitioning.
    groups_match_columns = all(rule.tokengroup == rule.column for rule in rules)
    group = (
        F.col("domain") if groups_match_columns else rule_setting(rules, "tokengroup")
    )
    return stacked.withColumns(
        {"tokengroup": group, "tokentemplate": rule_setting(rules, "tokentemplate")}
    )


def resolve_stacked(
    stacked: DataFrame,
    rules: Sequence[Rule],
    provider: TokenProvider,
    direction: Direction,
) -> DataFrame:
    """Add provider results to unpivoted rows that are already distinct on ``domain`` and lookup key."""
    return provider.resolve(with_rule_settings(stacked, rules), direction).select(
        *stacked.columns, direction.answer
    )


def build_token_migration(
    df: DataFrame,
    rules: Sequence[Rule],
    old_provider: TokenProvider,
    new_provider: TokenProvider,
) -> DataFrame:
    """Map each ``domain`` and ``old_token`` of a table to its ``new_token``, or to null if it cannot be migrated.

    Plaintext values pass between the providers inside the query plan and are not part of the result.
    """
    validate_rules(rules, df.columns)
    tokens = distinct_tokens(df, [rule.column for rule in rules])
    values = resolve_stacked(tokens, rules, old_provider, DETOKENIZE).select(
        "domain",
        F.col("token").alias("old_token"),
        clean(F.col("data"), rule_setting(rules, "dtype")).alias("data"),
    )
    # Unresolved tokens would share one request key and skew a single task, so salt their group with the old token.
    group = F.when(F.col("data").isNull(), F.col("old_token")).otherwise(
        F.col("tokengroup")
    )
    migrated = new_provider.resolve(
        with_rule_settings(values, rules).withColumn("tokengroup", group), TOKENIZE
    )
    return migrated.select("domain", "old_token", F.col("token").alias("new_token"))
