"""k-nearest-neighbour (kNN) toxicity scoring, with the neighbours returned as evidence.

A few words can make a long text toxic, so similarity over all words would match on topic and
language instead. As is standard for kNN text classifiers (Yang and Pedersen, 1997), feature
selection first keeps the terms that predict the label, and the rest are pooled into one feature.
Search over these terms is exact, using TF-IDF cosine similarity and a block-max index. Votes are
weighted by squared similarity and converted to probabilities by Platt scaling, which is fitted on
the examples' leave-one-out votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    broadcast_resource,
    split_batches,
    sorted_distinct,
)
from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.rows import bounded_sample, select_id_and_text, row_struct
from quayside.llm.words import shingle_sets, split_terms
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize, materialize_with_count

# Word prefixes of these lengths also count as terms, acting as a language-independent stemmer.
_STEM_LENGTHS = (4, 5, 7)
# A term is selected if it exceeds this odds ratio and its G statistic is significant at this level
# after a Bonferroni correction that uses the number of examples as the number of tests.
_MIN_ODDS_RATIO = 8.0
_SIGNIFICANCE = 0.05
# All other words in a text are pooled into one extra term with this weight. Without it, cosine
# similarity could not distinguish a text with one incidental term from a text with many.
_OTHER_WORDS_WEIGHT = 8.0
_SKETCH_SIZE = 3
_CANDIDATES_PER_EXAMPLE = 4
# Weight of a non-toxic prior vote, so that distant neighbours alone cannot flag a document.
_CLEAN_VOTE = 0.25
_VOTE_STEPS = 1000
_EVIDENCE_TYPE = "array<struct<id: bigint, toxic: boolean, cosine: double>>"


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 9,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    max_postings: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    labelled_docs: DataFrame | None = None,
) -> DataFrame:
    """Score each document's full text using its ``k`` nearest labelled examples.

    ``labels`` assigns 0 or 1 to a subset of the integer ids in ``labelled_docs``, which defaults to
    ``docs``. Model size is bounded: at most ``max_examples`` examples, sampled from four times as
    many labels after near-duplicate removal; ``max_terms`` terms; and only as many examples as fit
    in ``max_postings``. Document frequencies cover all of ``docs``, whose texts are never shuffled.

    Returns one row per input row: id, ``score`` from 0 to 1, ``evidence`` (the neighbours' ``id``,
    ``toxic`` and ``cosine``, nearest first) and ``text_hash``. A score depends only on the text,
    so null and duplicate ids pass through, and ties between neighbours are broken by their texts.

    A text that is null, empty or has no selected terms has no neighbours, is never returned as a
    neighbour, and is scored at the base rate of such examples. Null and unmatched labels are
    ignored; conflicting labels resolve to toxic. With no examples, every score is 0. Empty input
    produces no rows.
    """
    spark = docs.sparkSession
    texts, labelled_texts = (
        select_id_and_text(df, id_column, text_column).withColumn(
            "id", F.col("id").cast("bigint")
        )
        for df in (docs, docs if labelled_docs is None else labelled_docs)
    )
    deduped_labels = (
        labels.select(
            column(id_column).cast("bigint"), column(label_column).cast("boolean")
        )
        .toDF("id", "toxic")
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = _sample_examples(labelled_texts, deduped_labels, max_examples)
    terms = _select_toxic_terms(examples, max_terms)
    vectors = materialize(_count_terms(texts, terms))
    example_vectors = materialize(_count_terms(examples, terms))
    indexed_examples = _limit_postings(
        example_vectors.filter(F.size("terms") > 0), max_postings
    )
    get_model = broadcast_resource(
        spark, KnnModel, indexed_examples, _idf(vectors, len(terms)), k
    )

    slope, intercept = _calibrate(example_vectors, get_model)
    schema = f"id bigint, text_hash bigint, vote double, evidence {_EVIDENCE_TYPE}"
    score = 1 / (1 + F.exp(-(F.col("vote") * slope + intercept)))
    return vectors.mapInArrow(partial(_compute_knn_votes, get_model), schema).select(
        F.col("id").alias(id_column), score.alias("score"), "evidence", "text_hash"
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    cutoff: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    labelled_docs: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose toxicity score is below ``cutoff``, with their columns unchanged.

    The join key is the text hash, so rows with null or duplicate ids are filtered independently.
    """
    scores = score_toxicity(
        docs,
        labels,
        id_column=id_column,
        text_column=text_column,
        labelled_docs=labelled_docs,
    )
    toxic_hashes = (
        scores.filter(F.col("score") >= cutoff).select("text_hash").distinct()
    )
    text_hash = F.xxhash64(F.coalesce(column(text_column).cast("string"), F.lit("")))
    keyed_docs = docs.select(
        text_hash.alias("text_hash"), column(id_column).alias("id"), row_struct(docs)
    )
    clean_docs = lookup_join(
        keyed_docs, toxic_hashes, ["text_hash"], "id", "left_anti", few_match=True
    )
    return clean_docs.select("row.*")


class KnnModel:
    """kNN classifier over labelled examples, indexed by their TF-IDF vectors."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, k: int):
        self._idf, self._k = idf, k
        self.ids = examples["id"].to_numpy()
        self.text_hashes = examples["text_hash"].to_numpy()
        self.toxic = examples["toxic"].to_numpy()
        terms = examples["terms"].combine_chunks()
        counts = examples["counts"].combine_chunks()
        self._index = BlockMaxIndex(*self._unit_vectors(terms, counts), len(idf) + 1)

    def neighbours(
        self, batch: pa.RecordBatch, leave_own_out: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nearest examples' indices and cosine similarities per row of term counts."""
        terms, weights, offsets = self._unit_vectors(batch["terms"], batch["counts"])
        empty_result = np.empty(0, np.int64), np.empty(0)
        for text_hash, (start, stop) in zip(
            batch["text_hash"].to_numpy(), pairwise(offsets.tolist())
        ):
            if stop - start == 1:
                yield empty_result
                continue
            indices, similarities = self._index.search(
                terms[start:stop], weights[start:stop], self._k + leave_own_out
            )
            if leave_own_out:
                non_self = np.flatnonzero(self.text_hashes[indices] != text_hash)[
                    : self._k
                ]
                indices = indices[non_self]
                similarities = similarities[non_self]
            yield indices, similarities

    def vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted fraction of votes for the toxic label."""
        weights = similarities**2
        return float(weights @ self.toxic[indices] / (weights.sum() + _CLEAN_VOTE))

    def _unit_vectors(
        self, terms: pa.Array, counts: pa.Array
    ) -> tuple[np.ndarray, ...]:
        offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
        term_ids = terms.flatten().to_numpy()
        weights = (1 + np.log(counts.flatten().to_numpy())) * self._idf[term_ids]
        term_ids = np.insert(term_ids, offsets[1:], len(self._idf))
        weights = np.insert(weights, offsets[1:], _OTHER_WORDS_WEIGHT)
        offsets = offsets + np.arange(len(offsets))
        row_ids = offsets_to_parent_indices(offsets)
        return (
            term_ids,
            weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids],
            offsets,
        )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``id``, ``text`` and ``toxic`` for a deduplicated sample of the labelled texts.

    Many near-duplicates of one toxic text would make all its words look toxic. A text is therefore
    eligible only if, for each shingle hash in its bottom-k sketch, it sorts first among the texts
    that share that hash and label.
    """
    hashed_texts = texts.withColumn("text_hash", F.xxhash64("text"))
    labels, n_labels = materialize_with_count(labels)
    candidates = bounded_sample(
        labels, n_labels, _CANDIDATES_PER_EXAMPLE * max_examples, "id"
    )
    sketches = lookup_join(
        hashed_texts, candidates, ["id"], "text_hash", "inner"
    ).mapInArrow(
        _compute_sketches,
        "id bigint, text_hash bigint, toxic boolean, marks array<bigint>",
    )
    doc_key = F.struct("text_hash", "id", F.size("marks").alias("n_marks"))
    eligible, n_eligible = materialize_with_count(
        sketches.select(
            "toxic", doc_key.alias("holder"), F.explode("marks").alias("mark")
        )
        .groupBy("toxic", "mark")
        .agg(F.min("holder").alias("holder"))
        .groupBy("toxic", "holder")
        .count()
        .filter(F.col("count") == F.col("holder.n_marks"))
        .select("holder.id", "holder.text_hash", "toxic")
    )
    sample = bounded_sample(eligible, n_eligible, max_examples, "text_hash")
    examples = lookup_join(hashed_texts, sample, ["id", "text_hash"], "id", "inner")
    return materialize(examples.select("id", "toxic", "text").distinct())


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        min_hashes = (
            shingles[:_SKETCH_SIZE] for shingles in shingle_sets(batch["text"], 5)
        )
        sketches = pa.array(
            [hashes.view(np.int64).tolist() or [0] for hashes in min_hashes]
        )
        yield batch.select(["id", "text_hash", "toxic"]).append_column(
            "marks", sketches
        )


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, null where a word is too short."""
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms and their occurrences, each encoded as ``row_id * len(terms) + term_id``.

    If ``terms`` is None, all terms that occur in ``texts`` are used.
    """
    words = split_terms(texts)
    expanded_vocab = _expand_with_stems(words.vocabulary.cast(pa.string()))
    if terms is None:
        encoded = expanded_vocab.dictionary_encode()
        terms = encoded.dictionary
        term_ids = encoded.indices
    else:
        term_ids = pc.index_in(expanded_vocab, terms)
    term_ids = term_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
    match_positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.ids])
    matches = term_ids[:, words.ids[match_positions]]
    return (
        terms,
        (
            offsets_to_parent_indices(words.borders)[match_positions] * len(terms)
            + matches
        )[matches >= 0],
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most strongly associated with the toxic label, ranked by G statistic."""
    label_counts = dict(examples.groupBy("toxic").count().collect())
    n_toxic = label_counts.get(True, 0)
    n_clean = label_counts.get(False, 0)
    if not n_toxic or not n_clean:
        return []
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")

    def compute_cell_g(observed: Column, group_size: Column, rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (group_size * rate))
        ).otherwise(0.0)

    n_with_term = in_toxic + in_clean
    toxic_rate = n_toxic / (n_toxic + n_clean)
    n_without_term = n_toxic + n_clean - n_with_term
    g_statistic = (
        compute_cell_g(in_toxic, n_with_term, toxic_rate)
        + compute_cell_g(in_clean, n_with_term, 1 - toxic_rate)
        + compute_cell_g(n_toxic - in_toxic, n_without_term, toxic_rate)
        + compute_cell_g(n_clean - in_clean, n_without_term, 1 - toxic_rate)
    )
    has_high_odds = in_toxic * (n_clean - in_clean) > _MIN_ODDS_RATIO * in_clean * (
        n_toxic - in_toxic
    )
    top_terms = (
        examples.mapInArrow(
            _count_document_frequencies, "term string, in_toxic bigint, in_clean bigint"
        )
        .groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .filter(
            has_high_odds
            & (g_statistic >= 2 * math.log((n_toxic + n_clean) / _SIGNIFICANCE))
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        terms, occurrences = _find_term_occurrences(batch["text"], None)
        row_ids, term_ids = np.divmod(sorted_distinct(occurrences), len(terms))
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]
        counts = [
            np.bincount(term_ids[mask], minlength=len(terms))
            for mask in (toxic, ~toxic)
        ]
        yield pa.record_batch([terms, *counts], ["term", "in_toxic", "in_clean"])


def _count_terms(df: DataFrame, terms: list[str]) -> DataFrame:
    """Replace ``text`` with its hash and a sparse term-frequency vector (``terms``, ``counts``)."""
    hashed_texts = df.withColumn("text_hash", F.xxhash64("text"))
    schema = (
        hashed_texts.drop("text").schema.toDDL()
        + ", terms array<int>, counts array<int>"
    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            _, occurrences = _find_term_occurrences(
                batch["text"], pa.array(terms, pa.string())
            )
            flat_indices, counts = np.unique(occurrences, return_counts=True)
            row_ids, term_ids = np.divmod(flat_indices, len(terms))
            offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
            batch = batch.drop_columns("text")
            for name, values in (("terms", term_ids), ("counts", counts)):
                list_array = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                batch = batch.append_column(name, list_array)
            yield batch

    return hashed_texts.mapInArrow(vectorize_batches, schema)


def _idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term_id, count in (
        vectors.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term_id] = count
    return 1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))


def _limit_postings(examples: DataFrame, max_postings: int) -> pa.Table:
    """Collect the examples to index, up to a total of ``max_postings`` postings.

    Sorting by terms keeps similar examples adjacent, which tightens the block-max bounds.
    """
    n_postings = (F.size("terms") + 1).alias("n")
    sizes = examples.select("text_hash", n_postings).toArrow().sort_by("text_hash")
    over_limit = np.flatnonzero(np.cumsum(sizes["n"].to_numpy()) > max_postings)
    if len(over_limit):
        examples = examples.filter(
            F.col("text_hash") < sizes["text_hash"][over_limit[0]].as_py()
        )
    return examples.orderBy("terms", "counts", "text_hash", "toxic").toArrow()


def _compute_knn_votes(
    voters: Callable[[], KnnModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = voters()
    for batch in filter(len, batches):
        indices, similarities = zip(*model.neighbours(batch, leave_own_out=False))
        flat_indices = np.concatenate(indices)
        neighbours = pa.StructArray.from_arrays(
            [
                model.ids[flat_indices],
                model.toxic[flat_indices],
                np.concatenate(similarities),
            ],
            ["id", "toxic", "cosine"],
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "vote": list(map(model.vote, indices, similarities)),
                "evidence": pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, indices))), neighbours
                ),
            }
        )


def _calibrate(
    example_vectors: DataFrame, voters: Callable[[], KnnModel]
) -> tuple[float, float]:
    """Fit the log-odds slope and intercept on the examples' leave-one-out votes."""

    def compute_leave_one_out_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = voters()
        for batch in filter(len, batches):
            votes = [
                model.vote(*result)
                for result in model.neighbours(batch, leave_own_out=True)
            ]
            yield pa.record_batch({"vote": votes, "toxic": batch["toxic"]})

    vote_counts = (
        example_vectors.mapInArrow(
            compute_leave_one_out_votes, "vote double, toxic boolean"
        )
        .groupBy(F.round(F.col("vote") * _VOTE_STEPS) / _VOTE_STEPS, "toxic")
        .count()
        .collect()
    )
    return (
        fit_platt_scaling(*np.array(sorted(vote_counts), float).T)
        if vote_counts
        else (0.0, -np.inf)
    )


def fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a sigmoid to smoothed labels using Newton's method, following Platt (1999)."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - probs)))
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1])
