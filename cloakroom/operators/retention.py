"""Determine which vault tokens must be retained."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.times import timestamp_ntz_literal
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.tables import union_batches
from cloakroom.storage import Location


def classify_token_states(
    vault: DataFrame, used_tokens: DataFrame, cutoff: datetime, scratch: Location
) -> DataFrame:
    """Return each vault ``token`` with its ``vault_rows`` count and the first ``state`` that applies.

    - ``used``: appears in the ``token`` column of ``used_tokens``.
    - ``recent``: has a row whose load date is null or on or after ``cutoff``.
    - ``chained``: is the original value of a retained token, and is needed to fully detokenize it.
    - ``retired``: none of the above.
    """
    state = F.col("state")
    is_recent = F.coalesce(
        F.col("load_date") >= timestamp_ntz_literal(cutoff), F.lit(True)
    )
    occurrences = union_batches(
        [vault.select("token", is_recent.alias("recent")), used_tokens.select("token")]
    )
    retention_reason = F.when(F.bool_or(F.col("recent").isNull()), "used").when(
        F.bool_or("recent"), "recent"
    )
    tokens = occurrences.groupBy("token").agg(
        F.count("recent").alias("vault_rows"), retention_reason.alias("state")
    )
    tokens, token_count = scratch.pin_counted(
        tokens.filter(F.col("token").isNotNull() & (F.col("vault_rows") > 0))
    )

    unclassified_tokens = tokens.filter(state.isNull()).select(
        F.col("token").alias("target")
    )
    entries = vault.select(
        F.col("token").alias("source"), F.col("original_value").alias("target")
    ).dropna()
    edges = lookup_join(
        entries, unclassified_tokens, ["target"], "left_semi", max_entries=token_count
    ).distinct()
    chained_tokens = find_reachable_tokens(
        edges, tokens.filter(state.isNotNull()).select("token"), token_count, scratch
    )
    labelled_df = tokens.join(
        chained_tokens.withColumn("chained", F.lit("chained")), "token", "left"
    )
    return labelled_df.select(
        "token",
        "vault_rows",
        F.coalesce(state, "chained", F.lit("retired")).alias("state"),
    )


def find_reachable_tokens(
    edges: DataFrame, roots: DataFrame, max_roots: int, scratch: Location
) -> DataFrame:
    """Return each ``token`` reachable from ``roots`` through one or more ``source`` to ``target`` edges.

    Uses pointer jumping: every target gets one extra shortcut edge from an ancestor, whose distance doubles each
    iteration. The number of iterations is thus logarithmic in chain length, and the edge table never grows.
    """
    shortcuts = edges.groupBy("target").agg(
        F.min("source").alias("source"), F.lit(True).alias("shortcut")
    )
    edges, edge_count = scratch.pin_counted(union_batches([edges, shortcuts]))
    reachable_dfs = [roots.limit(0)]
    frontier = roots
    frontier_size = max_roots
    while edge_count:
        outgoing_edges = lookup_join(
            edges,
            frontier.toDF("source"),
            ["source"],
            "left_semi",
            max_entries=frontier_size,
        )
        frontier, frontier_size = scratch.pin_counted(
            outgoing_edges.select(F.col("target").alias("token")).distinct()
        )
        if not frontier_size:
            break
        reachable_dfs.append(frontier)
        edges = lookup_join(
            edges,
            frontier.toDF("target"),
            ["target"],
            "left_anti",
            max_entries=frontier_size,
        )
        shortcuts = edges.filter("shortcut")
        ancestors = shortcuts.select(
            F.col("target").alias("source"), F.col("source").alias("ancestor")
        )
        next_shortcuts = lookup_join(
            shortcuts, ancestors, ["source"], max_entries=edge_count
        )
        next_shortcuts = next_shortcuts.select(
            "target", F.coalesce("ancestor", "source").alias("source"), "shortcut"
        )
        edges, edge_count = scratch.pin_counted(
            edges.filter(F.col("shortcut").isNull()).unionByName(next_shortcuts)
        )
    return union_batches(reachable_dfs)
