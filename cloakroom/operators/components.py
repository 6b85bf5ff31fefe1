"""Connected components of a graph with integer nodes, by randomized contraction.

Each iteration merges every node into its root, the lowest-ranked node it is known to be connected to, and remaps
the edges to those roots. Ranks are randomized each time, so a constant fraction of the nodes is eliminated even
along a chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each task first
computes the components of its local edges, which saves most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.lookup import find_hot_keys, lookup_join, sample_for_skew
from cloakroom.storage import checkpoint_with_count

_EDGE_COLUMNS = ("left", "right")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``, identified by an arbitrary member."""
    edges, edge_count = checkpoint_with_count(
        edges.select(*[edges[i].cast("bigint").alias(_EDGE_COLUMNS[i]) for i in (0, 1)])
    )
    return (
        _contract_and_label(edges, 0)[0]
        if edge_count
        else edges.toDF("node", "component")
    )


def _contract_and_label(edges: DataFrame, iteration: int) -> tuple[DataFrame, int]:
    """Contract the graph once, label the result recursively, and propagate the labels back to the original nodes."""
    ranked = edges.select(
        *_EDGE_COLUMNS,
        *[F.xxhash64(endpoint, F.lit(iteration)) for endpoint in _EDGE_COLUMNS],
    )
    candidates = ranked.mapInArrow(
        _find_local_roots, "node bigint, leader bigint, rank bigint"
    )
    roots, node_count = checkpoint_with_count(
        candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("component"))
    )

    contracted = edges
    for endpoint, hot_keys in zip(
        _EDGE_COLUMNS,
        find_hot_keys(
            sample_for_skew(edges), *[[endpoint] for endpoint in _EDGE_COLUMNS]
        ),
    ):
        contracted = lookup_join(
            contracted,
            roots.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            hot_keys=hot_keys,
            max_entries=node_count,
        )
    root_cols = [f"{endpoint}_leader" for endpoint in _EDGE_COLUMNS]
    root_edges = contracted.select(
        F.least(*root_cols).alias("left"), F.greatest(*root_cols).alias("right")
    )
    remaining, remaining_count = checkpoint_with_count(
        root_edges.filter(F.col("left") != F.col("right")).distinct()
    )
    if not remaining_count:
        return roots, node_count

    labels, label_count = _contract_and_label(remaining, iteration + 1)
    labelled = lookup_join(
        roots, labels.toDF("component", "label"), ["component"], max_entries=label_count
    )
    return checkpoint_with_count(
        labelled.select("node", F.coalesce("label", "component").alias("component"))
    )


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within the same batch of edges."""
    for batch in batches:
        left, right, left_rank, right_rank = (
            column.to_numpy() for column in batch.columns
        )
        # The hash is a permutation of the 64-bit integers, so a rank uniquely identifies a node.
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([left_rank, right_rank]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([left, right])[first_indices]
        endpoints = endpoints.reshape(2, batch.num_rows)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
        )
