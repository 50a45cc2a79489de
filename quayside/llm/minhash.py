"""Near-duplicate document detection with min-max hashing.

Based on Ji, Li, Yan, Tian and Zhang, "Min-max hash for Jaccard similarity" (ICDM 2013). Under a
random permutation, the minimum and the maximum each match between two sets with probability equal
to their Jaccard similarity, so half as many permutations give an unbiased signature with lower
variance.

Documents that match in a signature band share an LSH bucket. Candidate pairs are then verified on
the full shingle sets, in three steps that keep large duplicate clusters cheap to process:

1. Identical sets are deduplicated.
2. Every member of a bucket is compared with the member that has the minimum id.
3. If a bucket still spans several connected components, the members outside its largest component
   are compared with all the others, unless they have too many unique shingles to reach the
   threshold. No match within a bucket is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.llm.batches import (
    lengths_to_offsets,
    from_binary,
    offsets_to_parent_indices,
    split_batches,
    to_binary,
)
from quayside.llm.rows import select_id_and_text, select_and_replicate, row_struct
from quayside.llm.tiles import (
    Columns,
    assign_tiles,
    assign_component_ids,
    map_tiles,
    split_tile_sides,
    dedup_result_columns,
)
from quayside.llm.words import shingle_sets
from quayside.operators.components import connected_components
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize, materialize_with_count, materialize_result

_PERMUTATIONS_PER_BAND = 4
_SHINGLES_PER_STEP = 1024
# Approximate block size in shingles; each document adds a fixed overhead of 500.
_BLOCK_SHINGLES = 500_000
_DOCUMENT_OVERHEAD = 500
# Above this many probe blocks in a bucket, counting shingles is cheaper than pairwise comparison.
_CROWD_BLOCKS = 4


class MinMaxHasher:
    """LSH hasher with enough bands to cap the false negative rate at ``miss_rate``.

    The bound applies to pairs whose similarity is at or above ``threshold``.
    """

    def __init__(self, threshold: float, miss_rate: float, seed: int):
        match_prob = threshold ** (2 * _PERMUTATIONS_PER_BAND)
        self.n_bands = (
            math.ceil(math.log(miss_rate) / math.log1p(-match_prob))
            if match_prob < 1
            else 1
        )
        n_permutations = self.n_bands * _PERMUTATIONS_PER_BAND
        rng = np.random.default_rng(seed)
        # Multiplying by an odd number permutes the 32-bit values, and shingles are already hashed.
        self._permutations = (
            rng.integers(1 << 32, size=(n_permutations, 1), dtype=np.uint32) | 1
        )
        self._band_mixers = (
            rng.integers(1 << 64, size=(n_permutations, 2), dtype=np.uint64) | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum hash under each permutation."""
        min_hashes = np.full(
            len(self._permutations), np.iinfo(np.uint32).max, np.uint32
        )
        max_hashes = np.zeros_like(min_hashes)
        values = shingles.astype(np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = self._permutations * values[start : start + _SHINGLES_PER_STEP]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.column_stack([min_hashes, max_hashes])

    def buckets(self, doc_shingles: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit bucket id per shingle set and band."""
        mixed = (
            np.array([self.signature(shingles) for shingles in doc_shingles])
            * self._band_mixers
        )
        return (
            mixed.reshape(len(doc_shingles), self.n_bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: its integer id, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``kept``, true for that id. ``miss_rate`` bounds the probability
    that a pair exactly at the threshold shares no bucket; it drops sharply for more similar pairs.

    Null or blank texts have no shingles and never match. A short text is a single shingle, and long
    texts are not truncated. Rows with the same id are treated as one document with the union of
    their matches. Rows with a null id never match, have a null component and are kept. Empty input
    returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or shingle_words < 1:
        raise ValueError(
            "needs 0 < threshold <= 1, 0 < miss_rate < 1 and shingle_words >= 1"
        )
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "id", F.col("id").cast("bigint")
    )
    signatures = materialize(
        texts.mapInArrow(
            partial(
                _compute_signatures,
                MinMaxHasher(threshold, miss_rate, seed),
                shingle_words,
            ),
            "id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
        )
    )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    components = materialize_result(
        docs.sparkSession,
        lambda: assign_component_ids(
            _find_duplicate_edges(texts, signatures, shingle_words, min_similarity)
        ),
    )
    return lookup_join(
        signatures.select("id", "n_shingles"), components, ["id"], "n_shingles"
    ).select(F.col("id").alias(id_column), "n_shingles", *dedup_result_columns())


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster found by `find_near_duplicates`, with its columns unchanged.

    If several rows share a kept id, one is chosen by text hash. All rows with a null id are kept.
    The lookup covers only ids with rows to drop, so documents without duplicates are just scanned.
    """
    clusters = find_near_duplicates(
        select_id_and_text(docs, id_column, text_column),
        shingle_words,
        threshold,
        id_column="id",
    )
    duplicate_keys = materialize(
        clusters.dropna(subset="id")
        .groupBy(F.col("id").alias("key"), "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    key = column(id_column).cast("bigint")
    tiebreaker = F.xxhash64(column(text_column))
    keyed_docs = docs.select(
        key.alias("key"), tiebreaker.alias("prefer"), row_struct(docs)
    )
    unaffected_docs = lookup_join(
        keyed_docs,
        duplicate_keys.select("key"),
        ["key"],
        "prefer",
        "left_anti",
        few_match=True,
    )
    copy_counts = duplicate_keys.filter("kept").select("key", F.lit(1).alias("copies"))
    return unaffected_docs.select("row.*").union(
        select_and_replicate(docs, key, copy_counts, tiebreaker)
    )


def _find_duplicate_edges(
    texts: DataFrame, signatures: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return enough verified edges to connect each duplicate cluster."""
    eligible = signatures.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    with_min_id = lookup_join(
        eligible, _min_id_per_shared_key(eligible, "digest"), ["digest"], "id"
    )
    is_duplicate = F.col("id") != F.coalesce("first", "id")
    deduplicated = with_min_id.filter(~is_duplicate)
    banded = deduplicated.select(
        "id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    members = materialize(
        lookup_join(
            banded, _min_id_per_shared_key(banded, "bucket"), ["bucket"], "id", "inner"
        ).distinct()
    )
    member_ids = members.select("id").distinct()
    candidates = lookup_join(
        texts, member_ids, ["id"], "id", "left_semi", few_match=True
    )
    doc_shingles = materialize(
        candidates.mapInArrow(
            partial(_compute_shingle_sets, width), "id bigint, shingles binary"
        )
    )

    endpoints = F.array(
        F.struct("id", "n_shingles"), F.struct(F.col("first").alias("id"), "n_shingles")
    )
    star_members = (
        members.select(F.col("first").alias("bucket"), F.inline(endpoints))
        .groupBy("bucket", "id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .withColumn("label", F.col("id"))
    )
    star_edges = _verify_candidates(
        star_members, F.col("id") == F.col("bucket"), doc_shingles, threshold
    )
    labels = materialize(connected_components(star_edges).toDF("id", "label"))
    unresolved = _prune_hot_buckets(
        _find_unresolved_members(members, labels), doc_shingles, threshold
    )
    cross_component_edges = _verify_candidates(
        unresolved, F.col("is_probe"), doc_shingles, threshold
    )
    return (
        with_min_id.filter(is_duplicate)
        .select("id", "first")
        .union(labels)
        .union(cross_component_edges)
    )


def _min_id_per_shared_key(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter(F.col("first") != F.col("last"))
        .drop("last")
    )


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-component buckets; those outside the largest component are probes.

    Buckets with the same majority component are merged, so that a large near-duplicate cluster is
    read once instead of once per band.
    """
    labeled = lookup_join(
        members.filter(F.col("id") != F.col("first")), labels, ["id"], "bucket"
    ).select("bucket", "id", "n_shingles", F.coalesce("label", "id").alias("label"))
    unresolved_buckets = (
        labeled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label")).alias("main"),
            F.sum("count").alias("size"),
        )
        .filter(F.col("main.count") < F.col("size"))
    )
    main_label = F.col("main.label")
    has_majority = 2 * F.col("main.count") >= F.col("size")
    return materialize(
        lookup_join(labeled, unresolved_buckets, ["bucket"], "id", "inner")
        .withColumn(
            "bucket",
            F.when(has_majority, F.xxhash64(main_label)).otherwise(F.col("bucket")),
        )
        .select(*labeled.columns, (F.col("label") != main_label).alias("is_probe"))
        .distinct()
    )


def _prune_hot_buckets(
    members: DataFrame, doc_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune the hot buckets caused by widely shared passages, without losing any match.

    A match requires at least ``threshold`` of a document's shingles to occur in the other document.
    A document that shares a smaller fraction with all other hot bucket members combined cannot
    match any of them, so it is dropped from those buckets.
    """
    hot_buckets, n_hot_buckets = materialize_with_count(
        members.filter("is_probe")
        .groupBy("bucket")
        .agg((F.sum(_weight()) > _CROWD_BLOCKS * _BLOCK_SHINGLES).alias("is_crowded"))
        .filter("is_crowded")
    )
    if not n_hot_buckets:
        return members
    flagged = lookup_join(members, hot_buckets, ["bucket"], "id")
    hot_docs = (
        flagged.filter("is_crowded")
        .groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    duplicate_ids = doc_shingles.groupBy("id").count().filter("count > 1")
    max_overlap = F.col("n_shingles") - F.col("count")
    prunable_ids = (
        lookup_join(doc_shingles, hot_docs.select("id"), ["id"], "id", "left_semi")
        .mapInArrow(_explode_shingles, "id bigint, shingle bigint")
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .count()
        .join(hot_docs, "id")
        .join(duplicate_ids, "id", "left_anti")
        .filter(
            max_overlap * threshold.denominator
            < F.col("n_shingles") * threshold.numerator
        )
        .select("id", F.lit(True).alias("is_crowded"))
    )
    return materialize(
        lookup_join(flagged, prunable_ids, ["id", "is_crowded"], "id", "left_anti")
    )


def _weight() -> Column:
    return F.col("n_shingles") + _DOCUMENT_OVERHEAD


def _verify_candidates(
    members: DataFrame, is_probe: Column, doc_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare probes with their bucket's members and return edges between matches' ``label``s."""
    tiles = assign_tiles(members, _weight(), _BLOCK_SHINGLES, is_probe)
    assignments = tiles.select("id", "label", "tile", "left", "right")
    tiled_shingles = lookup_join(doc_shingles, assignments, ["id"], "id", "inner")
    return map_tiles(
        tiled_shingles, partial(_find_spanning_edges, threshold), "a bigint, b bigint"
    )


def _compute_signatures(
    hasher: MinMaxHasher, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        doc_shingles = list(shingle_sets(batch["text"], width))
        buckets = pa.FixedSizeListArray.from_arrays(
            hasher.buckets(doc_shingles).ravel(), hasher.n_bands
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "buckets": buckets.cast(pa.list_(pa.int64())),
            }
        )


def _compute_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        doc_shingles = list(shingle_sets(batch["text"], width))
        serialized = to_binary(
            np.concatenate(doc_shingles),
            lengths_to_offsets([len(shingles) for shingles in doc_shingles]),
        )
        yield pa.record_batch({"id": batch["id"], "shingles": serialized})


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "shingles"):
        shingles, offsets = from_binary(batch["shingles"], np.int64)
        yield pa.record_batch(
            {
                "id": batch["id"].take(offsets_to_parent_indices(offsets)),
                "shingle": shingles,
            }
        )


def _find_spanning_edges(threshold: Fraction, tile: pa.RecordBatch) -> Columns:
    """Return edges between similar left and right rows, skipping pairs already connected."""
    shingles, offsets = from_binary(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    bitmaps = _build_shared_shingle_bitmaps(shingles, offsets)
    labels = tile["label"].to_numpy().copy()
    left, right = split_tile_sides(tile)
    edges = []
    for row in left:
        candidates = right[labels[right] != labels[row]]
        intersection = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[candidates] + sizes[row] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        for label in set(labels[matches].tolist()):
            edges.append((labels[row], label))
            labels[labels == label] = labels[row]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return {"a": src, "b": dst}


def _build_shared_shingle_bitmaps(
    shingles: np.ndarray, borders: np.ndarray
) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in at least two sets."""
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitmaps = np.zeros((len(borders) - 1, is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = (
        offsets_to_parent_indices(borders)[shared_mask] * bitmaps.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitmaps.reshape(-1),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps
