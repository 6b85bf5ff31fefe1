"""Entity resolution for parties using only their tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.keys import DOMAIN_TOKEN
from cloakroom.operators.components import connected_components
from cloakroom.operators.lookup import find_hot_keys, lookup_join, sample_for_skew
from cloakroom.operators.tables import unpivot_tokens


def link_parties(
    history: DataFrame, columns: Sequence[str], party_column: str = "party_id"
) -> DataFrame:
    """Cluster parties by shared tokens, returning each with its ``cluster_id`` (lowest party ID) and ``cluster_size``.

    Blank tokens are ignored. Parties sharing a token are linked to the one with the lowest ID rather than pairwise,
    which yields the same connected components with one edge each.
    """
    [hot_tokens] = find_hot_keys(
        unpivot_tokens(sample_for_skew(history), columns), DOMAIN_TOKEN
    )
    party_tokens = (
        unpivot_tokens(history, columns, party_column)
        .filter(F.trim("token") != "")
        .distinct()
    )
    hubs = party_tokens.groupBy(DOMAIN_TOKEN).agg(
        F.min(party_column).alias("hub"), F.max(party_column).alias("other")
    )
    shared_tokens = hubs.filter(F.col("hub") != F.col("other")).drop("other")
    edges = lookup_join(
        party_tokens, shared_tokens, DOMAIN_TOKEN, "inner", hot_keys=hot_tokens
    ).filter(F.col(party_column) != F.col("hub"))

    members = connected_components(edges.select("hub", party_column).distinct())
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    linked_parties = lookup_join(members, clusters, ["component"]).withColumnRenamed(
        "node", party_column
    )
    all_parties = (
        history.select(party_column)
        .distinct()
        .join(linked_parties, party_column, "left")
    )
    cluster_id = F.coalesce("cluster_id", party_column).alias("cluster_id")
    return all_parties.select(party_column, cluster_id, "cluster_size").fillna(
        1, "cluster_size"
    )


def match_parties(
    records: DataFrame,
    history: DataFrame,
    columns: Sequence[str],
    party_column: str = "party_id",
) -> DataFrame:
    """Match tokenized records to known parties, adding the number of parties per token as ``<column>_parties``.

    ``matched_<party_column>`` comes from the first of ``columns`` whose token belongs to exactly one party.
    """
    result = records
    for column, hot_keys in zip(
        columns,
        find_hot_keys(sample_for_skew(records), *[[column] for column in columns]),
    ):
        parties_by_token = (
            history.select(column, party_column).dropna().distinct().groupBy(column)
        )
        lookup_df = parties_by_token.agg(
            F.count("*").alias(f"{column}_parties"),
            F.min(party_column).alias(f"{column}_party"),
        )
        result = lookup_join(result, lookup_df, [column], hot_keys=hot_keys)
    count_columns = [f"{column}_parties" for column in columns]
    unique_matches = [
        F.when(F.col(f"{column}_parties") == 1, F.col(f"{column}_party"))
        for column in columns
    ]
    matched_party = F.coalesce(*unique_matches).alias(f"matched_{party_column}")
    return result.select(*records.columns, *count_columns, matched_party).fillna(
        0, count_columns
    )
