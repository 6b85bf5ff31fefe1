"""Audit and update a vault: a table of ``tokengroup``, ``token`` and ``original_value`` with one row per load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.keys import TOKEN_KEY, VALUE_KEY
from cloakroom.operators.lookup import find_hot_keys, lookup_join, sample_for_skew
from cloakroom.operators.tables import unique_value_per_key, union_batches
from cloakroom.providers.vault import values_by_token, vault_entries
from cloakroom.storage import checkpoint, observe_metrics

_ENTRY_COLUMNS = ["tokengroup", "token", "original_value"]


def search_tokens(vault: DataFrame, pattern: str) -> DataFrame:
    """Return each token containing a match for a case-sensitive Java regular expression, with its leftmost match."""
    matching = (
        vault.filter(F.col("token").rlike(pattern))
        .groupBy("token")
        .agg(F.count("*").alias("vault_rows"))
    )
    # regexp_instr counts UTF-16 code units, and a character above U+FFFF takes two.
    prefix_code_units = F.regexp_instr("token", F.lit(pattern)) - 1
    prefix = F.decode(
        F.substring(F.encode("token", "UTF-16BE"), 1, 2 * prefix_code_units), "UTF-16BE"
    )
    return matching.select(
        "token",
        F.regexp_extract("token", pattern, 0).alias("first_match"),
        (F.length(prefix) + 1).alias("match_at"),
        "vault_rows",
    )


def find_conflicts(vault: DataFrame) -> DataFrame:
    """Find tokens that map to multiple values or share a value with another token. Values are not returned."""
    [hot_keys] = find_hot_keys(sample_for_skew(vault_entries(vault)), VALUE_KEY)
    entries = vault_entries(vault).distinct()
    shared_values = entries.groupBy(*VALUE_KEY).count().filter(F.col("count") > 1)
    many_values = F.col("value_count") > 1
    many_tokens = F.col("max_tokens_per_value") > 1
    conflict = (
        F.when(many_values & many_tokens, "both")
        .when(many_values, "many_values")
        .otherwise("many_tokens")
    )
    return (
        lookup_join(entries, shared_values, VALUE_KEY, hot_keys=hot_keys)
        .groupBy("tokengroup", "token")
        .agg(
            F.count("*").alias("value_count"),
            F.coalesce(F.max("count"), F.lit(1)).alias("max_tokens_per_value"),
        )
        .filter(many_values | many_tokens)
        .withColumn("conflict", conflict)
    )


def resolve_chains(vault: DataFrame) -> DataFrame:
    """Resolve each token whose value is itself a token to its ``final_value`` and ``depth``, or flag it ``in_loop``.

    Pointer jumping doubles the path length on each iteration, so the number of joins is logarithmic in the chain
    length. Depths are contiguous, so once an iteration resolves no new token, all remaining paths lead to cycles.
    Only tokens are checkpointed between iterations; the plaintext value is looked up last.
    """
    resolved = values_by_token(vault)
    [hot_keys] = find_hot_keys(sample_for_skew(vault_entries(vault)), VALUE_KEY)
    tokens_as_values = resolved.select("tokengroup", F.col("token").alias("data"))
    edges = lookup_join(
        resolved, tokens_as_values, VALUE_KEY, "left_semi", hot_keys=hot_keys
    )
    initial_state = {
        "last": F.col("data"),
        "hops": F.lit(1).cast("bigint"),
        "ended": F.lit(False),
    }
    paths, path_count, pending_count = _checkpoint_paths(
        edges.withColumns(initial_state).drop("data")
    )
    while pending_count:
        next_hops = paths.select(
            "tokengroup",
            F.col("token").alias("last"),
            F.struct(*initial_state).alias("next"),
        )
        extended_paths = lookup_join(
            paths, next_hops, ["last", "tokengroup"], max_entries=path_count
        ).select(
            *TOKEN_KEY,
            F.coalesce("next.last", "last").alias("last"),
            (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
            F.coalesce("next.ended", F.lit(True)).alias("ended"),
        )
        paths, _, new_pending_count = _checkpoint_paths(extended_paths)
        if new_pending_count == pending_count:
            break
        pending_count = new_pending_count

    ended = F.col("ended")
    return lookup_join(
        paths, resolved.withColumnRenamed("token", "last"), ["last", "tokengroup"]
    ).select(
        "tokengroup",
        "token",
        (~ended).alias("in_loop"),
        F.when(ended, F.col("data")).alias("final_value"),
        F.when(ended, F.col("hops") + 1).cast("int").alias("depth"),
    )


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, int, int]:
    observed, observation = observe_metrics(
        paths, F.count("*").alias("total"), F.count_if(~F.col("ended")).alias("open")
    )
    checkpointed = checkpoint(observed)
    counts = observation.get
    return checkpointed, counts["total"], counts["open"]


def merge_provider_results(vault: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert ``results`` into the vault; return each distinct entry with its latest ``load_date`` and ``action``."""
    existing = vault.select(
        *_ENTRY_COLUMNS,
        F.col("load_date").alias("recorded_at"),
        F.lit(True).alias("recorded"),
    )
    incoming = results.select(*_ENTRY_COLUMNS, F.col("load_date").alias("answered_at"))
    entries = (
        union_batches([existing, incoming])
        .dropna(subset=_ENTRY_COLUMNS)
        .groupBy(*_ENTRY_COLUMNS)
    )
    latest = entries.agg(
        *[
            F.max(column).alias(column)
            for column in ("recorded", "recorded_at", "answered_at")
        ]
    )
    load_date = F.greatest("recorded_at", "answered_at")
    action = (
        F.when(F.col("recorded").isNull(), "inserted")
        .when(load_date.eqNullSafe(F.col("recorded_at")), "unchanged")
        .otherwise("updated")
    )
    return latest.select(
        *_ENTRY_COLUMNS, load_date.alias("load_date"), action.alias("action")
    )


def master_by_token(master: DataFrame) -> DataFrame:
    """Drop rows with nulls and deduplicate to one ``master`` struct per group and token; null if rows conflict."""
    return unique_value_per_key(
        master.dropna(), TOKEN_KEY, F.struct(*master.columns), "master"
    )


def repair(
    vault: DataFrame,
    master: DataFrame,
    attributes: Sequence[str],
    audit_columns: Mapping[str, Column],
) -> DataFrame:
    """Upsert the output of :func:`master_by_token` into the vault: update ``attributes`` and insert missing tokens.

    Inserted rows get the ``audit_columns`` values. Each row is labelled with its ``action``, and none is deleted.
    """
    valid_master = master.filter(F.col("master").isNotNull())
    master_values = {column: F.col("master")[column] for column in attributes}
    needs_update = F.col("master").isNotNull() & (
        F.struct(*attributes) != F.struct(*master_values.values())
    )
    existing = lookup_join(vault, valid_master, TOKEN_KEY).withColumns(
        {
            **{
                column: F.when(needs_update, value).otherwise(F.col(column))
                for column, value in master_values.items()
            },
            "action": F.when(needs_update, "updated").otherwise("unchanged"),
        }
    )
    missing = valid_master.join(
        vault.select(*TOKEN_KEY).distinct(), TOKEN_KEY, "left_anti"
    )
    inserted = missing.select("master.*").withColumns(
        {**audit_columns, "action": F.lit("inserted")}
    )
    return union_batches([existing.select(*vault.columns, "action"), inserted])
