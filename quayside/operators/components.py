"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration labels every node with the lowest-ranked node it is known to be connected to. Ranks are
rehashed every iteration, so a path of any length contracts in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.groups import with_group_totals
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize, materialize_with_count

# Limits a chunk to about a million edges, regardless of partition size.
_BATCHES_PER_CHUNK = 100
# Larger tasks contract more of the graph locally, which reduces the number of iterations.
_EDGES_PER_TASK = 250_000


def resolve_identities(
    df: DataFrame, row_id: str, identifiers: Mapping[str, Column]
) -> DataFrame:
    """Group rows that share any identifier, directly or transitively.

    Returns ``row_id``, which must be a unique integer, with ``group_id`` (the minimum id in the
    group) and ``group_size``. Null identifiers are ignored. Each row is linked only to the lowest
    id sharing its identifier, so the edge count stays linear even for very common identifiers.
    """
    id_structs = [
        F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))
        for kind, value in identifiers.items()
    ]
    node = F.col(row_id).cast("bigint").alias("node")
    exploded_df = df.select(node, F.inline(F.array(*id_structs))).filter(
        F.col("value").isNotNull()
    )
    edges = with_group_totals(
        exploded_df, ["kind", "value"], "node", first=(F.min, F.col("node"))
    )
    labels = connected_components(edges.select("node", "first"))
    components = with_group_totals(
        labels, ["label"], "node", least=(F.min, F.col("node")), size=(F.sum, F.lit(1))
    )
    return (
        df.select(node)
        .join(components, "node", "left")
        .select(
            F.col("node").alias(row_id),
            F.coalesce("least", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node`` that has an edge to another node.

    ``edges`` has two bigint columns. A label is the id of an arbitrary node in the component.
    """
    not_self_loop = F.col("a") != F.col("b")
    edges, n_edges = materialize_with_count(edges.toDF("a", "b").filter(not_self_loop))
    label_mappings = []
    while n_edges or not label_mappings:
        n_partitions = n_edges // _EDGES_PER_TASK + 1
        assignments = materialize(
            _choose_labels(edges.coalesce(n_partitions), seed=len(label_mappings))
        )
        label_mappings.append(assignments.select("node", "label").distinct())
        # If two chunks proposed different labels for a node, connect those labels.
        contracted_edges = assignments.select(
            F.col("proposed").alias("a"), F.col("label").alias("b")
        )
        edges, n_edges = materialize_with_count(
            contracted_edges.filter(not_self_loop).distinct()
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = lookup_join(
            mapping, labels.toDF("label", "final"), ["label"], "node"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return labels


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component, computed locally within a task.

    ``edges`` is a 2 x n array of zero-based node indices.
    """
    roots = np.arange(n_nodes)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Select the lowest-ranked proposed label for each node.

    Each chunk emits a node only once, so high-degree nodes do not skew the shuffle.
    """
    # The hash is one-to-one on a single 64-bit value, so ranks never collide.
    ranked_edges = edges.select(
        "a", "b", *(F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab")
    )
    proposals = ranked_edges.mapInArrow(
        _propose_labels, "node bigint, proposed bigint, rank bigint"
    )
    best_label = F.min_by("proposed", "rank").over(Window.partitionBy("node"))
    return proposals.select("node", "proposed", best_label.alias("label"))


def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propose labels from each chunk's local connected components, before the shuffle."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        a, b, rank_a, rank_b = map(np.asarray, pa.Table.from_batches(chunk).columns)
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        roots = find_component_roots(endpoints.reshape(2, -1), len(nodes))
        yield pa.record_batch(
            [nodes, nodes[roots], ranks[roots]], ["node", "proposed", "rank"]
        )
