"""How well cleaning, tokenizing and detokenizing serve a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import TEXT_WIDTH, clean, strip_whitespace, token_text
from cloakroom.functions.evaluation import computed_once
from cloakroom.keys import DOMAIN_TOKEN, TOKEN_KEY, VALUE_KEY
from cloakroom.operators.lookup import find_hot_keys, lookup, probe
from cloakroom.operators.tables import distinct_tokens, stack, stack_values
from cloakroom.operators.tokenize import resolve_stacked, rule_setting, with_groups
from cloakroom.providers.base import TokenProvider
from cloakroom.providers.vault import tokens_by_value, values_by_token, vault_entries
from cloakroom.rules import DETOKENIZE, Rule


def cleaning_collisions(
    rows: DataFrame, rules: Sequence[Rule], record: str
) -> DataFrame:
    """The cleaned values that several spellings share, and whether cutting to the fixed width is involved."""
    values = (
        stack_values(rows, rules, record)
        .dropna(subset="data")
        .withColumn("raw", strip_whitespace(F.col("raw")))
    )
    return (
        values.groupBy("domain", F.col("data").alias("cleaned"))
        .agg(
            F.count_distinct("raw").alias("spellings"),
            F.count_distinct(record).alias("record_count"),
            F.bool_or((F.col("dtype") == "str") & (F.length("raw") > TEXT_WIDTH)).alias(
                "truncated"
            ),
        )
        .filter(F.col("spellings") > 1)
    )


def detokenize_coverage(
    rows: DataFrame, rules: Sequence[Rule], provider: TokenProvider, by: str
) -> DataFrame:
    """Per domain and value of ``by``: the rows, those with a token, and those whose token has a clear value."""
    domains = {
        rule.column: [token_text(F.col(rule.column)).alias("token")] for rule in rules
    }
    stacked = stack(rows, domains, by)
    [hot_keys] = find_hot_keys(stack(probe(rows), domains), DOMAIN_TOKEN)
    answers = resolve_stacked(
        distinct_tokens(rows, list(domains)), rules, provider, DETOKENIZE
    )
    failures = answers.filter(F.col("data").isNull()).select(
        "domain", "token", F.lit(True).alias("failed")
    )
    uses = lookup(
        stacked.groupBy("domain", by, "token").count(),
        failures,
        DOMAIN_TOKEN,
        hot_keys=hot_keys,
    )

    has_token = F.col("token").isNotNull()
    counts = uses.groupBy("domain", by).agg(
        F.sum("count").alias("row_count"),
        _rows_where(has_token).alias("token_rows"),
        _rows_where(has_token & F.col("failed").isNull()).alias("clear_rows"),
        F.count("failed").alias("unresolved_tokens"),
    )
    return counts.withColumn("complete", F.col("token_rows") == F.col("clear_rows"))


def survival_funnel(
    rows: DataFrame, rules: Sequence[Rule], vault: DataFrame, by: str
) -> DataFrame:
    """Per value of ``by`` and domain, how many values survive cleaning, get a vault token and come back from it."""
    [hot_tokens] = find_hot_keys(probe(vault_entries(vault)), TOKEN_KEY)
    [hot_values] = find_hot_keys(stack_values(probe(rows), rules), VALUE_KEY)
    reversible = values_by_token(vault).select(
        *TOKEN_KEY, F.lit(True).alias("reversible")
    )
    dictionary = lookup(
        tokens_by_value(vault), reversible, TOKEN_KEY, hot_keys=hot_tokens
    )
    values = (
        stack_values(rows, rules, by)
        .groupBy(*VALUE_KEY, by, "domain", F.isnotnull("raw").alias("given"))
        .count()
    )
    return (
        lookup(values, dictionary, VALUE_KEY, hot_keys=hot_values)
        .groupBy(by, "domain")
        .agg(
            F.sum("count").alias("row_count"),
            _rows_where(F.col("given")).alias("raw_values"),
            _rows_where(F.isnotnull("data")).alias("cleaned_values"),
            _rows_where(F.isnotnull("token")).alias("tokenized"),
            _rows_where(F.col("reversible")).alias("came_back"),
        )
    )


def stray_clear_values(
    rows: DataFrame, rules: Sequence[Rule], vault: DataFrame
) -> DataFrame:
    """Each text ``held`` in a ``domain``'s token column that is really a clear value, with its ``token``."""
    [hot_values] = find_hot_keys(stack_values(probe(rows), rules), VALUE_KEY)
    held = distinct_tokens(rows, [rule.column for rule in rules])
    suspects = with_groups(held, rules).join(
        vault.select(*TOKEN_KEY).distinct(), TOKEN_KEY, "left_anti"
    )
    data = clean(F.col("token"), rule_setting(rules, "dtype"))
    cleaned = suspects.select(
        "domain",
        "tokengroup",
        F.col("token").alias("held"),
        computed_once(data).alias("data"),
    )
    found = lookup(
        cleaned, tokens_by_value(vault), VALUE_KEY, "inner", hot_keys=hot_values
    )
    return found.select("domain", "held", "token")


def _rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
