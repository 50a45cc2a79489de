"""Flatten a parent-child hierarchy that may contain cycles, using pointer doubling.

Each node keeps one ancestor pointer, whose distance doubles on every iteration, and propagates its
running totals to that ancestor. This takes about log2(depth) iterations over one row per node and
never materializes the transitive closure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.operators.groups import with_group_totals
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize


def rollup_hierarchy(
    nodes: DataFrame, node_id: str, parent_id: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over each node and all its descendants, as defined by ``parent_id``.

    Also returns ``head_id``, the node's root, and ``depth``, its distance from that root. A root
    is a node whose parent is null or unknown. Both are null if the ancestor chain enters a cycle.
    Each node is counted once, even in a cycle. ``node_id`` must be unique and measures non-null.
    """
    base_df = materialize(
        nodes.select(node_id, parent_id, *measures).toDF("node", "above", *measures)
    )
    parent_lookup = base_df.select(
        F.col("node").alias("above"), F.col("node").alias("parent")
    )
    state = lookup_join(base_df, parent_lookup, ["above"], "node").select(
        "node",
        F.coalesce("parent", "node").alias("target"),
        F.col("parent").isNotNull().cast("bigint").alias("steps"),
        F.col("parent").isNull().alias("ended"),
        F.col("node").alias("least"),
        *measures,
    )

    # Once the set of targets stops shrinking, any chain without a root leads into a cycle. The
    # targets are then the cycle nodes, and `least` converges to each cycle's minimum node ID.
    prev_n_targets = None
    while True:
        observation = Observation()
        state = materialize(
            _jump_pointers(state, measures).observe(
                observation,
                F.count_if(~F.col("ended")).alias("n_open"),
                F.count_if("is_target").alias("n_targets"),
                F.count_if(F.col("is_target") & F.col("least_fell")).alias(
                    "n_unsettled"
                ),
            )
        )
        metrics = observation.get
        if not metrics["n_open"] or (
            metrics["n_targets"] == prev_n_targets and not metrics["n_unsettled"]
        ):
            break
        prev_n_targets = metrics["n_targets"]

    # A node that leads into a cycle contributes to the totals of every node in that cycle.
    rootless_nodes = (
        state.filter(~F.col("ended"))
        .select("node", "cycle", "is_target")
        .join(base_df, "node")
    )
    cycle_nodes = with_group_totals(
        rootless_nodes,
        ["cycle"],
        "node",
        **{f"_{name}": (F.sum, F.col(name)) for name in measures},
    ).filter("is_target")
    non_cycle_nodes = state.filter(F.col("ended") | ~F.col("is_target")).select(
        "node",
        F.when(F.col("ended"), F.col("target")).alias("head_id"),
        F.when(F.col("ended"), F.col("steps")).cast("int").alias("depth"),
        *measures,
    )
    return non_cycle_nodes.unionByName(
        cycle_nodes.select(
            "node", *(F.col(f"_{name}").alias(name) for name in measures)
        ),
        allowMissingColumns=True,
    ).withColumnRenamed("node", node_id)


def _jump_pointers(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Advance each node's pointer to its target's target and add the node's incoming totals."""
    incoming_totals = (
        state.filter(~F.col("ended"))
        .groupBy(F.col("target").alias("node"))
        .agg(F.struct(*(F.sum(name).alias(name) for name in measures)).alias("below"))
    )
    targets = state.select(
        F.col("node").alias("target"),
        F.struct("target", "steps", "ended", "least").alias("next"),
    )
    return (
        lookup_join(state, targets, ["target"], "node", "inner")
        .join(incoming_totals, "node", "left")
        .select(
            "node",
            "next.target",
            (F.col("steps") + F.col("next.steps")).alias("steps"),
            "next.ended",
            F.least("least", "next.least").alias("least"),
            (F.col("next.least") < F.col("least")).alias("least_fell"),
            F.col("next.least").alias("cycle"),
            F.col("below").isNotNull().alias("is_target"),
            *(
                (F.col(name) + F.coalesce(F.col("below")[name], F.lit(0))).alias(name)
                for name in measures
            ),
        )
    )
