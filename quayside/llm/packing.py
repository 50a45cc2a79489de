"""Pack documents into training windows that each match the target mixture of sources.

Each source is a token queue, and each window is one round of deficit round-robin (Shreedhar and
Varghese, 1996): a queue is credited its share of the window, sends whole tokens and carries the
fractional deficit over to the next round. The number of tokens a queue has sent can be computed
from the round number alone. Each task can therefore derive the deficits at its documents' offsets
independently of other tasks, and only the last window of the corpus needs padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import column
from quayside.llm.batches import (
    lengths_to_offsets,
    from_binary,
    broadcast_resource,
    concat_ranges,
    split_batches,
    to_binary,
)
from quayside.llm.rows import uniform, with_prefix_sum
from quayside.llm.tokens import Encoder
from quayside.operators.groups import with_row_numbers
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize, materialize_with_count

TOKEN_ID_DTYPE = "<u4"
_SHARE_UNITS = 1 << 26
_PASSTHROUGH_COLUMNS = ["id", "copy", "source", "doc_tokens"]
_PIECE_SCHEMA = (
    "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
)


class RoundRobin:
    """Deficit round-robin schedule for queues of known lengths, in exact integer arithmetic.

    Queues are visited in order of exhaustion. Each gets its share of the capacity left by earlier
    queues, so an exhausted queue's share is redistributed and every round is full.
    """

    def __init__(self, lengths: Sequence[int], weights: Sequence[float], window: int):
        self.window, self._lengths = window, list(lengths)
        self.last_queue = len(lengths) - 1
        self.full_rounds = sum(lengths) // window
        shares = [max(weight / (sum(weights) or 1), 1 / window) for weight in weights]
        self._quanta = [round(share * _SHARE_UNITS) for share in shares]
        self._order = sorted(
            range(len(lengths)),
            key=lambda queue: Fraction(lengths[queue], self._quanta[queue]),
        )

    def sent(
        self, queues: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count tokens sent in ``rounds`` rounds by each queue, and by those visited before it."""
        remaining_tokens = sum(self._lengths)
        remaining_quanta = sum(self._quanta)
        capacity = total_capacity = np.minimum(rounds * self.window, remaining_tokens)
        queue_sent = np.zeros_like(capacity)
        preceding_sent = np.zeros_like(capacity)
        for queue in self._order:
            length = self._lengths[queue]
            quantum = self._quanta[queue]
            quota = _proportional_share(capacity, quantum, remaining_quanta)
            remaining_tokens = remaining_tokens - length
            remaining_quanta = remaining_quanta - quantum
            sent = np.clip(quota, capacity - remaining_tokens, length)
            mask = queues == queue
            queue_sent[mask], preceding_sent[mask] = (
                sent[mask],
                (total_capacity - capacity)[mask],
            )
            capacity = capacity - sent
        return queue_sent, preceding_sent


class NestedRoundRobin:
    """Schedule for a batch of documents that subdivides the last outer queue among its sources.

    The subqueues are numbered starting at that queue's index and form the leaves of a binary tree.
    Each internal node is a two-way round-robin, so a document needs only the nodes on the path to
    its leaf. ``forks`` holds them: per level, the token counts of the first subtree and of both.
    """

    def __init__(self, outer: RoundRobin, queues: np.ndarray, forks: pa.Array):
        self._outer = outer
        self._queues = np.minimum(queues, outer.last_queue)
        self._leaves = queues - outer.last_queue
        self._forks = forks.flatten().to_numpy()
        lengths = forks.value_lengths().fill_null(0).to_numpy()
        self._starts = lengths_to_offsets(lengths)
        self._depth = lengths.max() // 2

    def sent(
        self, doc_indices: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count tokens sent as in `RoundRobin.sent`, for the queues of the given documents."""
        queue_sent, preceding_sent = self._outer.sent(self._queues[doc_indices], rounds)
        nested = np.flatnonzero(self._leaves[doc_indices] >= 0)
        leaves = self._leaves[doc_indices[nested]]
        starts = self._starts[doc_indices[nested]]
        for level in range(self._depth):
            left_tokens = self._forks[starts + 2 * level]
            node_tokens = self._forks[starts + 2 * level + 1]
            capacity = queue_sent[nested]
            quantum = np.rint(left_tokens / node_tokens * _SHARE_UNITS).astype(np.int64)
            left_sent = np.clip(
                _proportional_share(capacity, quantum, _SHARE_UNITS),
                capacity - (node_tokens - left_tokens),
                left_tokens,
            )
            is_right = (leaves >> level) & 1
            queue_sent[nested] = np.where(is_right, capacity - left_sent, left_sent)
            preceding_sent[nested] += is_right * left_sent
        return queue_sent, preceding_sent

    def round_of(self, doc_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a document's queue sends the token at a position."""
        rounds = np.zeros(len(doc_indices), np.int64)
        for bit in reversed(range(self._outer.full_rounds.bit_length())):
            candidates = rounds + (1 << bit)
            rounds = np.where(
                self.sent(doc_indices, candidates)[0] <= positions, candidates, rounds
            )
        return rounds

    def visits(
        self, doc_start: np.ndarray, doc_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (document, round) pairs in which tokens may be sent, at most one per token."""
        doc_indices = np.arange(len(doc_start))
        first_round = self.round_of(doc_indices, doc_start)
        n_rounds = self.round_of(doc_indices, doc_end - 1) - first_round + 1
        n_visits = np.minimum(n_rounds, doc_end - doc_start)
        visit_docs = np.repeat(doc_indices, n_visits)
        rounds = concat_ranges(first_round, n_visits)
        # A queue with a quota under one token per round skips rounds, so look up rounds by token.
        if (is_sparse := (n_visits < n_rounds)[visit_docs]).any():
            rounds[is_sparse] = self.round_of(
                visit_docs[is_sparse], concat_ranges(doc_start, n_visits)[is_sparse]
            )
        is_new = np.concatenate(
            [[True], (np.diff(visit_docs) > 0) | (np.diff(rounds) > 0)]
        )
        return visit_docs[is_new], rounds[is_new]


def _proportional_share(
    capacity: np.ndarray, quantum: np.ndarray | int, total_quanta: int
) -> np.ndarray:
    """Return ``capacity * quantum / total_quanta``, rounded, without integer overflow."""
    quotient, remainder = np.divmod(capacity, total_quanta)
    return (
        quotient * quantum + (remainder * quantum + total_quanta // 2) // total_quanta
    )


def pack_by_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill windows.

    ``weights`` sets each source's target share of every window. Unlisted sources share a queue of
    weight 0. Without weights, shares follow the input distribution, so that no queue is exhausted
    early; the ``max_queues`` largest sources are then scheduled directly and the rest within one
    shared queue. Each of these queues has a quota of at least one token per window. Within the
    shared queue, every source has its own deficit and a share proportional to its token count,
    regardless of the number of sources. No tokens are dropped. Within a source, documents are in a
    random order that depends only on their ids and the seed.

    Returns one row per piece: id, ``copy``, ``source``, ``doc_tokens``, its ``start`` and
    ``length`` in the document, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids``
    as little-endian unsigned 32-bit integers. Use `assemble_windows` to concatenate the pieces.

    A null or empty text encodes to just ``end_id``, and a long one spans as many windows as needed.
    Null is treated as its own source. Rows with duplicate or null ids are all packed and are
    distinguished by the zero-based ``copy``. Empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    stored_type = (
        "<u2"
        if max(Encoder(tokenizer_json).n_ids, end_id + 1) <= 1 << 16
        else TOKEN_ID_DTYPE
    )
    encoder = broadcast_resource(docs.sparkSession, Encoder, tokenizer_json)
    texts = docs.select(
        column(id_column).alias("id"),
        column(source_column).cast("string").alias("source"),
        F.coalesce(column(text_column).cast("string"), F.lit("")).alias("text"),
    )
    encoded = materialize(
        texts.mapInArrow(
            partial(_encode, encoder, end_id, stored_type),
            _extend_schema(texts.drop("text"), "doc_tokens bigint, ids binary"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    queue, schedule, has_shared_queue = _plan_queues(
        encoded, weights, max_queues, window
    )
    metadata = encoded.drop("ids").withColumn("queue", queue)
    if has_shared_queue:
        source_tree = _build_source_tree(
            metadata.filter(F.col("queue") == schedule.last_queue)
        )
        metadata = lookup_join(
            metadata, source_tree.select("source", "leaf"), ["source"], "row"
        )
        metadata = metadata.withColumn(
            "queue", F.col("queue") + F.coalesce("leaf", F.lit(0))
        )
        encoded = lookup_join(
            encoded, source_tree.select("source", "forks"), ["source"], "row"
        )
    else:
        encoded = encoded.withColumn("forks", F.lit(None).cast("array<bigint>"))
    queued = lookup_join(
        encoded, _compute_queue_offsets(metadata, seed), ["row"], "row", "inner"
    )
    pieces = queued.mapInArrow(
        partial(_split_into_pieces, schedule, stored_type),
        _extend_schema(queued.select(_PASSTHROUGH_COLUMNS), _PIECE_SCHEMA),
    )
    return pieces.withColumnRenamed("id", id_column)


def assemble_windows(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with its padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    pad_hex = F.lit(pad_id.to_bytes(4, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, (window - F.col("n_tokens")).cast("int")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            F.concat(concatenated_ids, padding).alias("ids"),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(ddl)])


def _encode(
    encoder: Callable[[], Encoder],
    end_id: int,
    stored_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids, offsets = encoder().encode(batch["text"])
        ids_with_eos = np.insert(ids.astype(stored_type), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        yield pa.record_batch(
            [
                batch["id"],
                batch["source"],
                lengths,
                to_binary(ids_with_eos, lengths_to_offsets(lengths)),
            ],
            ["id", "source", "doc_tokens", "ids"],
        )


def _plan_queues(
    encoded: DataFrame,
    weights: Mapping[str | None, float] | None,
    max_queues: int,
    window: int,
) -> tuple[Column, RoundRobin, bool]:
    """Return the outer queue expression, the schedule, and whether the shared queue is in use."""
    if weights is None:
        source_sizes = encoded.groupBy("source").agg(
            F.sum("doc_tokens").alias("tokens")
        )
        top_sources = source_sizes.orderBy(F.desc("tokens"), "source").limit(max_queues)
        names = [row.source for row in top_sources.collect()]
    else:
        names = list(weights)
    matches = [
        F.when(F.col("source").eqNullSafe(name), index)
        for index, name in enumerate(names)
    ]
    queue = F.coalesce(*matches, F.lit(len(names)))
    tokens_by_queue = dict(
        encoded.groupBy(queue.alias("queue")).agg(F.sum("doc_tokens")).collect()
    )
    lengths = [tokens_by_queue.get(index, 0) for index in range(len(names) + 1)]
    shares = lengths if weights is None else [*weights.values(), 0]
    return queue, RoundRobin(lengths, shares, window), lengths[-1] > 0


def _build_source_tree(df: DataFrame) -> DataFrame:
    """Return the `NestedRoundRobin` ``leaf`` and ``forks`` for each ``source`` in one queue."""
    source_sizes = df.groupBy("queue", "source").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    ranked = source_sizes.withColumns({"rank": uniform("source"), "one": F.lit(1)})
    sources, n_sources = materialize_with_count(ranked)
    levels = F.sequence(F.lit(0), F.lit(max((n_sources - 1).bit_length() - 1, 0)))
    path_nodes = materialize(
        with_prefix_sum(sources, "queue", "rank", ["source"], "one")
        .select(
            "source",
            "tokens",
            F.col("before").alias("leaf"),
            F.explode(levels).alias("level"),
        )
        .withColumn("fork", F.expr("leaf % shiftleft(1L, level)"))
    )
    node_sizes = path_nodes.groupBy("level", "fork").agg(
        F.sum(F.col("tokens") * (1 - F.getbit("leaf", "level"))).alias("first"),
        F.sum("tokens").alias("both"),
    )
    path = F.sort_array(
        F.collect_list(F.struct("level", F.array("first", "both").alias("sizes")))
    )
    return materialize(
        lookup_join(path_nodes, node_sizes, ["level", "fork"], "leaf", "inner")
        .groupBy("source", "leaf")
        .agg(F.flatten(path["sizes"]).alias("forks"))
    )


def _compute_queue_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` with its ``copy``, ``queue`` and token offset in it (``before``)."""
    numbered = with_row_numbers(
        df.withColumn("id_hash", F.xxhash64("id")), ["id_hash"], "row"
    )
    ranked = numbered.select(
        *("row", "queue", "doc_tokens"),
        (F.col("position") - 1).alias("copy"),
        uniform("id_hash", "position", F.lit(seed)).alias("rank"),
    )
    with_offsets = with_prefix_sum(
        materialize(ranked), "queue", "rank", ["row"], "doc_tokens"
    )
    return with_offsets.select("row", "copy", "queue", "before")


def _split_into_pieces(
    outer: RoundRobin, stored_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        schedule = NestedRoundRobin(outer, batch["queue"].to_numpy(), batch["forks"])
        doc_start = batch["before"].to_numpy()
        doc_end = doc_start + batch["doc_tokens"].to_numpy()
        doc_indices, rounds = schedule.visits(doc_start, doc_end)

        sent_before, preceding_before = schedule.sent(doc_indices, rounds)
        sent_after, preceding_after = schedule.sent(doc_indices, rounds + 1)
        start = np.maximum(sent_before, doc_start[doc_indices])
        length = np.minimum(sent_after, doc_end[doc_indices]) - start
        ids, _ = from_binary(batch["ids"], stored_type)
        pieces = {
            **{name: batch[name].take(doc_indices) for name in _PASSTHROUGH_COLUMNS},
            "start": start - doc_start[doc_indices],
            "length": length,
            "sequence_id": rounds,
            "offset": preceding_after - preceding_before + start - sent_before,
            "ids": to_binary(ids.astype(TOKEN_ID_DTYPE), lengths_to_offsets(length)),
        }
        yield pa.record_batch(pieces).filter(length > 0)
