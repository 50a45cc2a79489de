"""Tiled pairwise comparison within buckets, and component ids for the resulting clusters.

A bucket too large for one task is split into blocks, and each pair of blocks forms a tile of
bounded size. Candidate pairs exist only inside a task; its output is linear in the member count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import groups
from quayside.operators.components import connected_components
from quayside.operators.lookup import lookup_join

Columns = Mapping[str, np.ndarray | pa.Array]

_ROWS_PER_BATCH = 10_000


def assign_tiles(
    members: DataFrame, weight: Column, block_weight: int, is_probe: Column
) -> DataFrame:
    """Replicate each row (``bucket``, ``id``, ...) once per ``tile`` it belongs to.

    Each probe is paired with every other member of its bucket in exactly one tile, where one is
    flagged ``left`` and the other ``right``; a row may be both. Non-probe members need not be
    compared with each other, so a very large bucket with few probes takes only linear work.
    """
    annotated = members.withColumns({"_weight": weight, "_probe": is_probe})
    probe = F.col("_probe")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("_weight")).otherwise(0)) / block_weight
        )

    large_buckets = (
        annotated.groupBy("bucket")
        .agg(
            count_blocks(probe).alias("_probes"),
            count_blocks(~probe).alias("_others"),
            F.sum("_weight").alias("_all"),
        )
        .filter(F.col("_all") > block_weight)
    )
    n_probe_blocks = F.col("_probes")
    n_other_blocks = F.col("_others")
    is_small = F.col("_all").isNull()
    block, partner = F.col("_own"), F.col("_partner")
    block_expr = (
        F.when(is_small, 0)
        .when(probe, F.pmod(F.xxhash64("id"), n_probe_blocks))
        .otherwise(n_probe_blocks + F.pmod(F.xxhash64("id"), n_other_blocks))
    )
    n_tiles = (
        F.when(is_small, 1)
        .when(probe, n_probe_blocks + n_other_blocks)
        .otherwise(n_probe_blocks)
    )
    return (
        lookup_join(annotated, large_buckets, ["bucket"], "id")
        .filter(n_tiles > 0)
        .withColumn("_own", block_expr)
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            *members.drop("bucket").columns,
            F.xxhash64(
                "bucket", F.least(block, partner), F.greatest(block, partner)
            ).alias("tile"),
            (probe & (block <= partner)).alias("left"),
            (block >= partner).alias("right"),
        )
    )


def map_tiles(
    df: DataFrame, compare: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Repartition by ``tile``, apply ``compare`` to each tile and return the combined results."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for tile in groups(batches, "tile"):
            if result := pa.record_batch(compare(tile)):
                buffer.append(result)
                n_buffered_rows += len(result)
            if n_buffered_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, n_buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    # Tiles are expensive for their size in bytes, so fix the partition count to stop AQE from
    # coalescing small partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def split_tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides."""
    left, right = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
    )
    return np.flatnonzero(left), np.flatnonzero(right)


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to ``component_id``, the minimum id in its connected component.

    Ids that are the minimum of their own component are omitted.
    """
    labels = connected_components(edges)
    min_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    components = lookup_join(labels, min_ids, ["label"], "node")
    return components.filter(F.col("node") != F.col("component_id")).select(
        F.col("node").alias("id"), "component_id"
    )


def dedup_result_columns() -> list[Column]:
    """Return the ``component_id`` and ``kept`` columns of rows joined to `assign_component_ids`."""
    component_id = F.coalesce("component_id", "id")
    return [
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    ]
