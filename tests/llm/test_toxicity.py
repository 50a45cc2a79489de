"""Tests for toxicity scoring. All insults are made-up words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.batches import lengths_to_offsets
from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.toxicity import fit_platt_scaling, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    get_sample_dir,
)
from tests.support import assert_rows, create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zog", "yuk", "wub"]


def make_labelled_rows():
    """Return document rows and labels. Every fourth is toxic, with one or two distinct insults."""
    rows, labels = [], []
    for doc_id in range(100, 300):
        insults = (
            [INSULTS[doc_id % 3]] * (1 + doc_id % 5) + [INSULTS[doc_id % 7 % 3]]
            if doc_id % 4 == 0
            else []
        )
        rows.append((doc_id, " ".join([generate_text(doc_id, 60), *insults]), "a"))
        labels.append((doc_id, int(bool(insults))))
    return rows, labels


def test_block_max_index_returns_exact_top_k_and_prunes_most_blocks():
    rng = np.random.default_rng(7)
    # Integer weights keep the floating-point sums exact and produce frequent ties.
    examples = rng.integers(1, 9, (6000, 40)) * (rng.random((6000, 40)) < 0.05) * 1.0
    examples = examples[np.argsort(examples.argmax(axis=1), kind="stable")]
    row_ids, term_ids = np.nonzero(examples)
    index = BlockMaxIndex(
        term_ids,
        examples[row_ids, term_ids],
        lengths_to_offsets((examples > 0).sum(axis=1)),
        40,
    )
    for query in examples[::20]:
        dot_products = examples @ query
        expected_ids = [
            row_id
            for row_id in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row_id]
        ]
        actual_ids, scores = index.search(np.flatnonzero(query), query[query > 0], 7)
        assert (
            actual_ids.tolist() == expected_ids
            and scores.tolist() == dot_products[expected_ids].tolist()
        )
    assert index.blocks_scored < 0.3 * 300 * 6000 / 32


def test_platt_scaling_recovers_sigmoid_parameters():
    votes = np.linspace(0, 1, 11)
    rates = 1 / (1 + np.exp(3 - 7 * votes))
    counts = 1e6 * np.concatenate([rates, 1 - rates])
    fitted_params = fit_platt_scaling(
        np.tile(votes, 2), np.repeat([1.0, 0.0], 11), counts
    )
    assert fitted_params == pytest.approx((7, -3), abs=0.01)


def test_evidence_has_exact_cosine_similarity_and_edge_case_rows_get_base_rate(spark):
    rows, labels = make_labelled_rows()
    base_text = generate_text("rant", 200)
    rows += [
        (doc_id, apply_random_edits(base_text, doc_id, 2) + " zog", "a")
        for doc_id in range(300, 340)
    ]
    labels += [(doc_id, 1) for doc_id in range(300, 340)] + [
        (None, 1),
        (1, None),
        (999, 1),
        (100, 0),
    ]
    unlabelled_rows = [
        (20, generate_text(20, 100_000) + " Wub,YUK! yuk", "a"),
        (21, base_text, "a"),
    ]
    rows += [*EDGE_CASE_DOCUMENTS, *unlabelled_rows]
    scored_rows = score_toxicity(
        create_documents_df(spark, *rows), create_df(spark, LABEL_SCHEMA, *labels)
    ).collect()
    assert_rows([(row.doc_id,) for row in scored_rows], [row[:1] for row in rows])

    non_toxic_rows = [
        row for row in scored_rows if (row.doc_id or 0) < 10 or row.doc_id == 21
    ]
    assert {(row.score < 0.05, len(row.evidence)) for row in non_toxic_rows} == {
        (True, 0)
    }

    text_by_id = {doc_id: (text or "").lower() for doc_id, text, _ in rows}
    doc_freqs = np.array(
        [sum(insult in text for text in text_by_id.values()) for insult in INSULTS]
    )

    def compute_tfidf(doc_id):
        term_freqs = np.array([text_by_id[doc_id].count(insult) for insult in INSULTS])
        weights = (term_freqs > 0) * (1 + np.log(np.maximum(term_freqs, 1)))
        weights = np.append(
            weights * (1 + np.log((1 + len(rows)) / (1 + doc_freqs))), 8
        )
        return weights / np.linalg.norm(weights)

    (toxic_row,) = (row for row in scored_rows if row.doc_id == 20)
    top_similarities = sorted(
        (compute_tfidf(20) @ compute_tfidf(doc_id) for doc_id in range(100, 300, 4)),
        reverse=True,
    )[:9]
    assert toxic_row.score > 0.9 and all(
        neighbour.toxic for neighbour in toxic_row.evidence
    )
    assert [neighbour.cosine for neighbour in toxic_row.evidence] == pytest.approx(
        top_similarities
    )
    assert [
        compute_tfidf(20) @ compute_tfidf(neighbour.id)
        for neighbour in toxic_row.evidence
    ] == pytest.approx(top_similarities)


def test_score_is_zero_without_labels(spark):
    scored_df = score_toxicity(
        create_documents_df(spark, (1, "zog", "a")), create_df(spark, LABEL_SCHEMA)
    )
    assert_rows(scored_df.select("doc_id", "score"), [(1, 0.0)])


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    # Exclude low-quality samples: some are labelled toxic but contain no toxic words.
    labels_df = spark.read.parquet(f"{get_sample_dir('sf0.1')}/labels.parquet").filter(
        "quality = 1"
    )
    scored_df = queries.toxicity_scores(spark, get_sample_dir("sf0.1")).filter(
        "held_out"
    )
    true_positives, predicted_positives, actual_positives, brier_score = (
        scored_df.join(labels_df, "doc_id")
        .agg(
            *(
                F.sum(F.expr(expr))
                for expr in ("predicted * toxic", "predicted", "toxic")
            ),
            F.avg((F.col("score") - F.col("toxic")) ** 2),
        )
        .first()
    )
    assert (
        true_positives / actual_positives > 0.95
        and true_positives / predicted_positives > 0.95
        and brier_score < 0.01
    )
