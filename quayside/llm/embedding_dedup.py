"""Find near-duplicate vectors using binary quantization with error bounds.

Based on Gao and Long, "RaBitQ" (SIGMOD 2024). Each unit vector is randomly rotated and quantized to
its sign bits plus a correction factor: the inner product of the code and the vector. Dividing the
code by that factor gives the vector plus a zero-mean error of known variance. Each vector has two
codes from independent rotations, so the first code of one vector and the second code of another
give an unbiased estimate of their cosine similarity. Candidate generation therefore only needs to
shuffle the codes.

The exact similarity is computed when the estimate's upper confidence bound reaches the threshold.
Large groups are first split into cells by locality-sensitive hashing (LSH), using several hash
tables that are each keyed on a subset of the code bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.llm.batches import from_binary, broadcast_resource
from quayside.llm.tiles import (
    Columns,
    assign_tiles,
    assign_component_ids,
    map_tiles,
    split_tile_sides,
    dedup_result_columns,
)
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize, materialize_result

_MIN_BITS = 256
_MAX_CELL_BITS = 30


class Quantizer:
    """Binary quantizer for unit vectors of a fixed dimension."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions = dimensions
        self.bits = max(_MIN_BITS, math.ceil(dimensions / 8) * 8)
        rng = np.random.default_rng([seed, dimensions])
        self._rotations = np.linalg.qr(rng.normal(size=(2, self.bits, dimensions)))[0]
        self._bit_order = np.concatenate(
            [rng.permutation(2 * self.bits) for _ in range(64)]
        )
        self.layout = np.dtype(
            [("signs", "u1", (2, self.bits // 8)), ("factors", "<f4", 2)]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(unit_vectors), self.layout)
        for side, rotation in enumerate(self._rotations):
            rotated = unit_vectors @ rotation.T
            codes["signs"][:, side] = np.packbits(rotated > 0, axis=1)
            codes["factors"][:, side] = np.abs(rotated).sum(axis=1) / math.sqrt(
                self.bits
            )
        return codes

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise cosine similarities between the left and right codes."""
        return self._decode(left, 0) @ self._decode(right, 1).T

    def deviations(
        self, left: np.ndarray, right: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the maximum standard error per left code, given a true similarity of ``cosine``."""
        left_var = self._variances(left, 0)
        max_right_var = self._variances(right, 1).max()
        cross_term = left_var * max_right_var * max(self.dimensions - 2 + cosine**2, 0)
        return np.sqrt((left_var + max_right_var) * (1 - cosine**2) + cross_term)

    def cells(self, codes: np.ndarray, n_tables: int, n_bits: int) -> np.ndarray:
        """Return each code's cell in each LSH table. Each table uses a different subset of bits."""
        bits = np.unpackbits(codes["signs"].reshape(len(codes), -1), axis=1)
        bit_indices = np.resize(self._bit_order, (n_tables, n_bits))
        return np.column_stack(
            [bits[:, idx] @ (1 << np.arange(n_bits)) for idx in bit_indices]
        )

    def _decode(self, codes: np.ndarray, side: int) -> np.ndarray:
        signs = (
            np.unpackbits(codes["signs"][:, side], axis=1).astype(np.float32) * 2 - 1
        )
        scale = codes["factors"][:, side, None] * np.float32(math.sqrt(self.bits))
        return signs @ self._rotations[side].astype(np.float32) / scale

    def _variances(self, codes: np.ndarray, side: int) -> np.ndarray:
        """Return the quantization error variance in any direction orthogonal to each vector."""
        return np.maximum(codes["factors"][:, side] ** -2.0 - 1, 0) / (self.bits - 1)


class SimilaritySearch:
    """Executor-side steps of the similarity search."""

    def __init__(
        self,
        threshold: float,
        sigmas: float,
        miss_rate: float,
        tile_rows: int,
        seed: int,
    ):
        self._threshold = threshold
        self._sigmas = sigmas
        self._seed = seed
        self._tile_rows, self._quantizers = tile_rows, {}
        bit_match_prob = min(1 - math.acos(threshold) / math.pi, 1 - 1e-9)
        self._tables_for_bits = [1] + [
            math.ceil(math.log(miss_rate) / math.log1p(-(bit_match_prob**n_bits)))
            for n_bits in range(1, _MAX_CELL_BITS + 1)
        ]

    def tables(self, group_size: int) -> tuple[int, int]:
        """Return the number of LSH tables and bits per table with the lowest estimated cost.

        The cost model treats shuffling one row as ``2 * tile_rows`` comparisons.
        """
        costs = [
            n_tables * (group_size / 2**n_bits + 2 * self._tile_rows)
            for n_bits, n_tables in enumerate(self._tables_for_bits)
        ]
        n_bits = int(np.argmin(costs))
        return self._tables_for_bits[n_bits], n_bits

    def encode(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Add a ``digest`` that identifies exact duplicates in a group, and the binary ``code``."""
        digests = [None] * len(batch)
        codes = [None] * len(batch)
        dimensions = batch["dimensions"].to_numpy()
        groups = batch["group"].to_numpy()
        for dim in np.unique(dimensions[dimensions > 0]).tolist():
            indices = np.flatnonzero(dimensions == dim)
            vectors = _to_matrix(batch["vector"].take(indices))
            is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            indices = indices[is_valid]
            vectors = vectors[is_valid]
            scaled, norms = _scale_vectors(vectors)
            encoded = self._quantizer(dim).encode(scaled / norms[:, None])
            for idx, vector, code in zip(indices, vectors, encoded):
                digests[idx] = xxhash.xxh3_128_digest(
                    groups[idx].tobytes() + vector.tobytes()
                )
                codes[idx] = code.tobytes()
        batch = batch.append_column("digest", pa.array(digests, pa.binary()))
        yield batch.append_column("code", pa.array(codes, pa.binary()))

    def place(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Add a ``cells`` column with the row's cell in each of its group's LSH tables."""
        keys = np.column_stack([batch["dimensions"], batch["group_size"]])
        for dimensions, group_size in np.unique(keys, axis=0).tolist():
            rows = batch.filter((keys == (dimensions, group_size)).all(axis=1))
            quantizer, codes = self._codes(rows)
            cells = quantizer.cells(codes, *self.tables(group_size))
            cell_lists = pa.FixedSizeListArray.from_arrays(
                cells.ravel(), cells.shape[1]
            )
            yield rows.append_column("cells", cell_lists.cast(pa.list_(pa.int64())))

    def screen(self, tile: pa.RecordBatch) -> Columns:
        """Filter a tile to the rows in at least one candidate pair, using only the codes."""
        left, right, _ = self._undecided(tile)
        candidates = tile.take(np.union1d(left, right))
        return dict(zip(candidates.column_names, candidates.columns))

    def link(self, tile: pa.RecordBatch) -> Columns:
        """Verify candidate pairs using exact cosine similarity.

        Returns each linked row's link count and a representative id for its connected component
        within the tile.
        """
        left, right, is_candidate = self._undecided(tile)
        vectors, norms = _scale_vectors(_to_matrix(tile["vector"]))
        cosines = vectors[left] @ vectors[right].T
        cosines /= np.outer(norms[left], norms[right])
        is_match = is_candidate & (cosines >= self._threshold)
        n_copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for idx, match_mask in zip(left, is_match):
            neighbors = right[match_mask]
            n_links[idx] += n_copies[neighbors].sum()
            n_links[neighbors] += n_copies[idx]
            if (roots[neighbors] != roots[idx]).any():
                roots[np.isin(roots, roots[neighbors])] = roots[idx]
        linked_indices = np.flatnonzero(n_links)
        return {
            "digest": tile["digest"].take(linked_indices),
            "id": tile["id"].take(linked_indices),
            "n_links": n_links[linked_indices],
            "reached": tile["id"].take(roots[linked_indices]),
        }

    def _undecided(
        self, tile: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left indices, right indices and mask of candidate pairs for this tile."""
        quantizer, codes = self._codes(tile)
        left, right = split_tile_sides(tile)
        margins = self._sigmas * quantizer.deviations(
            codes[left], codes[right], self._threshold
        )
        cutoffs = (self._threshold - margins - 1e-5).astype(np.float32)
        is_candidate = (
            quantizer.estimates(codes[left], codes[right]) >= cutoffs[:, None]
        )
        if np.array_equal(left, right):
            row_ids = tile["row"].to_numpy()
            is_candidate &= row_ids[:, None] < row_ids
        left, right, is_candidate = _drop_unpaired(left, right, is_candidate)
        # Avoid double counting: keep a pair only in the first LSH table where it collides.
        if table_idx := tile["table"][0].as_py():
            cells = quantizer.cells(
                codes, table_idx, self.tables(tile["group_size"][0].as_py())[1]
            )
            for previous_cells in cells.T:
                is_candidate &= previous_cells[left, None] != previous_cells[right]
        return _drop_unpaired(left, right, is_candidate)

    def _codes(self, batch: pa.RecordBatch) -> tuple[Quantizer, np.ndarray]:
        quantizer = self._quantizer(batch["dimensions"][0].as_py())
        return quantizer, from_binary(batch["code"], quantizer.layout)[0]

    def _quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self._quantizers:
            self._quantizers[dimensions] = Quantizer(dimensions, self._seed)
        return self._quantizers[dimensions]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    sigmas: float = 5.0,
    miss_rate: float = 1e-4,
    tile_rows: int = 2048,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors with the same label and a float64 cosine similarity of at least ``threshold``.

    Returns one row per input row: its integer id, ``n_links`` (the number of other rows directly
    linked to it), ``component_id`` (the minimum id in its connected component) and ``kept`` (true
    for that minimum id).

    Pairs below the threshold are never linked. A pair exactly at the threshold is missed only if
    its estimate is off by more than ``sigmas`` standard deviations, or if it shares no LSH cell,
    which happens with a probability of about ``miss_rate``. Each task compares about ``tile_rows``
    by ``tile_rows`` rows, and identical vectors are deduplicated first. If ``label_column`` is
    None, all rows are compared.

    A row is never linked if its id, label or vector is null, or if the vector is empty, all zeros
    or contains a null or non-finite element. A null id gives a null ``component_id``. Vectors of
    different dimensions are never linked. Duplicate rows are linked like any other identical
    vectors. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("needs 0 < threshold <= 1 and 0 < miss_rate < 1")
    search = broadcast_resource(
        vectors.sparkSession,
        SimilaritySearch,
        threshold,
        sigmas,
        miss_rate,
        tile_rows,
        seed,
    )
    vector_id = column(id_column).cast("bigint")
    vector = column(vector_column)
    label = column(label_column) if label_column else F.lit(0)
    is_comparable = vector_id.isNotNull() & label.isNotNull() & vector.isNotNull()
    input_df = vectors.select(
        vector_id.alias("id"),
        F.xxhash64(label, F.size(vector)).alias("group"),
        F.when(is_comparable, F.size(vector)).otherwise(0).alias("dimensions"),
        vector.alias("vector"),
    )
    encoded = materialize(
        _apply_search_step(
            input_df, search, SimilaritySearch.encode, "digest binary, code binary"
        ).withColumn("row", F.monotonically_increasing_id())
    )
    components = materialize_result(
        vectors.sparkSession, partial(_find_components, encoded, search, tile_rows)
    )
    return lookup_join(
        encoded.select("id", "digest", "row"), components, ["digest"], "row"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        *dedup_result_columns(),
    )


def _find_components(
    encoded: DataFrame, search: Callable[[], SimilaritySearch], tile_rows: int
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per ``digest``, for vectors with at least one link."""
    distinct_vectors = materialize(
        encoded.filter(F.col("digest").isNotNull())
        .groupBy("digest", "group", "dimensions")
        .agg(
            *(F.min(name).alias(name) for name in ("id", "row", "code")),
            F.count("*").alias("copies"),
        )
    )
    group_sizes = distinct_vectors.groupBy("group").agg(
        F.count("*").alias("group_size")
    )
    codes = distinct_vectors.select("group", "dimensions", "row", "code")
    codes_with_sizes = lookup_join(
        codes, group_sizes.filter(F.col("group_size") > 1), ["group"], "row", "inner"
    )
    bucket_members = (
        materialize(
            _apply_search_step(
                codes_with_sizes, search, SimilaritySearch.place, "cells array<bigint>"
            )
        )
        .select("*", F.posexplode("cells").alias("table", "cell"))
        .select(
            F.xxhash64("group", "table", "cell").alias("bucket"),
            F.col("row").alias("id"),
            *("dimensions", "group_size", "table", "code"),
        )
    )
    tiles = assign_tiles(
        bucket_members, F.lit(1), tile_rows, F.lit(True)
    ).withColumnRenamed("id", "row")
    candidates = map_tiles(
        tiles, lambda tile: search().screen(tile), tiles.schema.toDDL()
    )
    candidates = candidates.join(
        distinct_vectors.select("row", "digest", "id", "copies"), "row"
    )
    candidate_vectors = lookup_join(
        encoded.select("row", "vector"), candidates, ["row"], "row", "inner"
    )
    matches = materialize(
        map_tiles(
            candidate_vectors,
            lambda tile: search().link(tile),
            "digest binary, id bigint, n_links bigint, reached bigint",
        )
    )
    exact_duplicate_links = distinct_vectors.filter(F.col("copies") > 1).select(
        "digest", "id", F.col("copies") - 1
    )
    return (
        matches.select("digest", "id", "n_links")
        .union(exact_duplicate_links)
        .groupBy("digest", "id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(assign_component_ids(matches.select("id", "reached")), "id", "left")
        .select(
            "digest", "n_links", F.coalesce("component_id", "id").alias("component_id")
        )
    )


def _apply_search_step(
    df: DataFrame,
    search: Callable[[], SimilaritySearch],
    step: Callable[[SimilaritySearch, pa.RecordBatch], Iterator[pa.RecordBatch]],
    added_columns_ddl: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from step(search(), batch)

    return df.mapInArrow(process_batches, f"{df.schema.toDDL()}, {added_columns_ddl}")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix. Null elements become NaN."""
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling keeps squares from overflowing."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    left_mask = pair_mask.any(axis=1)
    right_mask = pair_mask.any(axis=0)
    return left[left_mask], right[right_mask], pair_mask[left_mask][:, right_mask]
