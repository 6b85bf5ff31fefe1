"""Tokenize, detokenize and retokenize whole tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import token_text
from cloakroom.operators.audits import find_untokenized_values
from cloakroom.operators.free_text import SSN_PATTERN, replace_mentions
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.tables import unpivot_tokens
from cloakroom.operators.tokenize import (
    CLEAR_SUFFIX,
    TOKEN_SUFFIX,
    ProviderResults,
    attach_provider_results,
    coverage,
    replace_with_tokens,
    build_token_migration,
    unresolved_count,
)
from cloakroom.providers import TokenProvider, VaultProvider
from cloakroom.rules import DETOKENIZE, TOKENIZE, Direction, Rule, validate_rules
from cloakroom.sinks.tables import publish_table
from cloakroom.storage import AnyPath, Location, observe_metrics, shared_folder

log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """Raised before publishing when a table's output row count does not match its input."""


class Coverage(NamedTuple):
    """The number of non-null values in a column and how many of them the provider resolved."""

    asked: int
    answered: int


@dataclass(frozen=True)
class TableRun:
    """The written ``table`` and the ``coverage`` of each rule's column, which is also saved to ``_coverage.json``."""

    table: DataFrame
    coverage: Mapping[str, Coverage]


def tokenize_into(
    df: DataFrame,
    rules: Sequence[Rule],
    provider: TokenProvider,
    path: AnyPath,
    *,
    misses_as: str | None = None,
) -> TableRun:
    """Write ``df`` with each rule's column tokenized. ``misses_as`` adds a column counting values without a token."""
    return _translate_into(
        df, rules, provider, TOKENIZE, path, in_place=True, misses_as=misses_as
    )


def detokenize_into(
    df: DataFrame, rules: Sequence[Rule], provider: TokenProvider, path: AnyPath
) -> TableRun:
    """Write ``df`` with the plaintext value of each rule's column added as ``<column>_detoken``."""
    return _translate_into(df, rules, provider, DETOKENIZE, path, in_place=False)


def tokenize_mentions_into(
    df: DataFrame,
    rule: Rule,
    provider: TokenProvider,
    path: AnyPath,
    pattern: str = SSN_PATTERN,
) -> DataFrame:
    """Write ``df`` with each ``pattern`` match in the rule's free-text column tokenized and counted in ``replaced``.

    Nothing is published if a match cannot be tokenized or the row count changes.
    """
    validate_rules([rule], df.columns)
    target = Location(df.sparkSession, path)
    with shared_folder(
        target.spark
    ).staging() as staging_dir, target.publishing() as tmp_dir:
        result_df, metrics = observe_metrics(
            replace_mentions(df, rule, provider, pattern, staging_dir),
            F.count("*").alias("rows"),
        )
        result_df.write.parquet(str(tmp_dir))
        if metrics.get["rows"] != (input_count := df.count()):
            raise RowCountMismatchError(
                f"{input_count} rows were read but {metrics.get['rows']} came out"
            )
    return target.read_table(result_df.schema)


def retokenize_into(
    df: DataFrame,
    rules: Sequence[Rule],
    old_provider: TokenProvider,
    new_provider: TokenProvider,
    output_dir: AnyPath,
) -> TableRun:
    """Migrate a table from one provider's tokens to another's without persisting plaintext.

    Creates ``output_dir`` containing the ``token_map``, the tokens that failed to migrate (``unmoved``) and the
    ``table``, whose ``lost`` column counts the tokens in each row that became null.
    """
    output = Location(df.sparkSession, output_dir)
    with output.publishing() as tmp_dir:
        token_map_df = publish_table(
            build_token_migration(df, rules, old_provider, new_provider),
            tmp_dir / "token_map",
        )
        publish_table(
            token_map_df.filter(F.col("new_token").isNull()).drop("new_token"),
            tmp_dir / "unmoved",
        )
        # Treat the token map as a vault, so that detokenizing an old token returns the new one.
        mapping_provider = VaultProvider(
            token_map_df.toDF("tokengroup", "token", "original_value")
        )
        column_rules = [replace(rule, tokengroup=rule.column) for rule in rules]
        run = _translate_into(
            df,
            column_rules,
            mapping_provider,
            DETOKENIZE,
            tmp_dir / "table",
            in_place=True,
            misses_as="lost",
        )
    return replace(run, table=(output / "table").read_table(run.table.schema))


def repair_untokenized(
    df: DataFrame, rules: Sequence[Rule], vault: DataFrame, path: AnyPath
) -> DataFrame:
    """Write a copy of a tokenized table with remaining plaintext values replaced by their vault tokens.

    The copy is partitioned by ``repaired``, a bit string with one digit per rule, where 1 means the field was replaced.
    Returns one row per replaced field: its ``domain``, its new ``token`` and the columns not covered by a rule.
    """
    validate_rules(rules, df.columns)
    columns = [rule.column for rule in rules]
    target = Location(df.sparkSession, path)
    with shared_folder(
        target.spark
    ).staging() as staging_dir, target.publishing() as tmp_dir:
        untokenized_df = staging_dir.pin(find_untokenized_values(df, rules, vault))
        untokenized_count = untokenized_df.count()
        repaired_df = df.withColumn("repaired", F.lit(""))
        for column in columns:
            repaired_df = _replace_untokenized_values(
                repaired_df, column, untokenized_df, untokenized_count
            )
        repaired_df.write.partitionBy("repaired").parquet(str(tmp_dir))

    changed_df = target.read_table(repaired_df.schema).filter(
        F.col("repaired").contains("1")
    )
    was_replaced = {
        column: F.substring("repaired", position, 1) == "1"
        for position, column in enumerate(columns, 1)
    }
    new_tokens_df = changed_df.withColumns(
        {column: F.when(was_replaced[column], F.col(column)) for column in columns}
    )
    return unpivot_tokens(new_tokens_df, columns, *df.drop(*columns).columns)


def _replace_untokenized_values(
    df: DataFrame, column: str, untokenized_df: DataFrame, untokenized_count: int
) -> DataFrame:
    lookup_df = (
        untokenized_df.filter(F.col("domain") == column)
        .drop("domain")
        .toDF("_held", "_token")
    )
    joined_df = lookup_join(
        df.withColumn("_held", token_text(F.col(column))),
        lookup_df,
        ["_held"],
        max_entries=untokenized_count,
    )
    token = F.col("_token").cast(df.schema[column].dataType)
    repair_flags = F.concat("repaired", F.when(token.isNull(), "0").otherwise("1"))
    return joined_df.withColumns(
        {column: F.coalesce(token, column), "repaired": repair_flags}
    ).drop("_held", "_token")


def _translate_into(
    df: DataFrame,
    rules: Sequence[Rule],
    provider: TokenProvider,
    direction: Direction,
    path: AnyPath,
    *,
    in_place: bool,
    misses_as: str | None = None,
) -> TableRun:
    """Tokenize or detokenize ``df`` and publish the result to ``path``.

    The input is scanned twice. Counts are collected during the write and validated before publishing.
    """
    suffix = TOKEN_SUFFIX if in_place else CLEAR_SUFFIX
    target = Location(df.sparkSession, path)
    with shared_folder(
        target.spark
    ).staging() as staging_dir, target.publishing() as tmp_dir:
        if provider.answers_in_place:
            resolved_df, input_count = (
                attach_provider_results(df, rules, provider, direction, suffix),
                df.count(),
            )
        else:
            provider_results = ProviderResults.gather(
                df, rules, provider, direction, staging_dir
            )
            resolved_df, input_count = (
                provider_results.attach(df, suffix),
                provider_results.table_rows,
            )
        result_df, metrics = observe_metrics(
            resolved_df,
            F.count("*").alias("_rows"),
            *coverage(rules, direction, suffix),
        )
        if misses_as:
            result_df = result_df.withColumn(
                misses_as, unresolved_count(rules, direction, suffix)
            )
        if in_place:
            result_df = replace_with_tokens(result_df, rules)
        result_df.write.parquet(str(tmp_dir))

        counts = metrics.get
        if counts["_rows"] != input_count:
            raise RowCountMismatchError(
                f"{input_count} rows were read but {counts['_rows']} came out"
            )
        column_coverage = {
            rule.column: Coverage(*counts[rule.column]) for rule in rules
        }
        (tmp_dir / "_coverage.json").write_text(
            json.dumps(
                {column: stats._asdict() for column, stats in column_coverage.items()}
            )
        )
    log.info("wrote %d rows to %s; %s", input_count, target, column_coverage)
    return TableRun(target.read_table(result_df.schema), column_coverage)
