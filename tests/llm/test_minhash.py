from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm import minhash
from quayside.llm.tiles import assign_tiles
from quayside.llm.words import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    find_connected_components,
    create_numbered_documents_df,
    generate_text,
)
from tests.support import assert_rows, to_multiset, create_df, get_shuffle_write_bytes


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def cluster_by_brute_force(texts, shingle_size, threshold):
    shingles = [get_shingles(text, shingle_size) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        >= threshold
    ]
    component_ids = find_connected_components(range(len(shingles)), edges)
    return [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(shingles))
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\v\u00a0\x1c"), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashes_preserve_intersection_sizes(texts, shingle_size):
    hashed_shingles = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(texts, pa.string()), shingle_size)
    ]
    raw_shingles = [get_shingles(text, shingle_size) for text in texts]
    intersection_sizes = [len(a & b) for a in hashed_shingles for b in hashed_shingles]
    assert intersection_sizes == [
        len(a & b) for a in raw_shingles for b in raw_shingles
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = minhash.MinMaxHasher(0.85, 1e-4, seed=0)
    rng = np.random.default_rng(1)
    signature_matches, bucket_collisions = [], []
    for _ in range(400):
        union = rng.integers(1 << 63, size=2000, dtype=np.uint64)
        a, b = union[:1850], union[150:]
        signature_matches.append(hasher.signature(a) == hasher.signature(b))
        bucket_collisions.append(np.equal(*hasher.buckets([a, b])).any())
    assert np.mean(signature_matches, axis=(0, 1)) == pytest.approx(
        [0.85, 0.85], abs=0.01
    )
    assert all(bucket_collisions)


def test_clusters_match_brute_force_when_buckets_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 12_000)
    monkeypatch.setattr(minhash, "_CROWD_BLOCKS", 0.3)
    base_text = generate_text("crowd", 100)
    shared_passage = generate_text("passage", 70)
    words = generate_text("run", 600).split()
    texts = [
        # Many of these variants fall just above or below the threshold; the base text is excluded.
        *(apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(3, 120)),
        *(
            f"{shared_passage} {generate_text(seed // 2, 12)} {seed}"
            for seed in range(60)
        ),
        *(" ".join(words[start : start + 200]) for start in range(0, 400, 12)),
        *(" ".join(words[:length]) for length in (22, 19, 16)),
        *["Two Words", "two\twords ", "two words two", "ÉTÉ", "été"] * 2,
    ]
    result_df = minhash.find_near_duplicates(
        create_numbered_documents_df(spark, texts), shingle_words=3, threshold=0.85
    )
    assert_rows(result_df, cluster_by_brute_force(texts, 3, Fraction(85, 100)))


def test_shuffle_size_scales_linearly_when_all_documents_share_a_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 5_000)
    shared_passage = generate_text("passage", 100)
    shuffle_bytes = []
    for n_docs in (500, 2000):
        docs_df = create_numbered_documents_df(
            spark,
            [f"{shared_passage} {generate_text(seed, 22)}" for seed in range(n_docs)],
        )
        bytes_before = get_shuffle_write_bytes(spark)
        result_df = minhash.find_near_duplicates(
            docs_df, shingle_words=3, threshold=0.85
        )
        assert result_df.filter("kept").count() == n_docs
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert shuffle_bytes[1] < 5 * shuffle_bytes[0]


def test_each_candidate_pair_is_assigned_to_exactly_one_bounded_tile(spark):
    rows = [(1, i, i < 12) for i in range(100)] + [
        (2, 100 + i, i < 2) for i in range(4)
    ]
    members_df = create_df(spark, "bucket bigint, id bigint, probe boolean", *rows)
    assignments = assign_tiles(members_df, F.lit(1), 5, F.col("probe")).collect()
    tile_pairs = {
        (a.tile, min(a.id, b.id), max(a.id, b.id))
        for a in assignments
        if a.left
        for b in assignments
        if b.right and b.tile == a.tile and b.id != a.id
    }
    expected_pairs = [
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[2]
    ]
    assert_rows([pair for _, *pair in tile_pairs], expected_pairs)
    assert max(to_multiset((row.tile,) for row in assignments).values()) <= 20


def test_handles_edge_case_rows(spark):
    long_duplicate_doc = (9, EDGE_CASE_DOCUMENTS[4][1] + " more", "b")
    shared_prefix_doc = (
        10,
        EDGE_CASE_DOCUMENTS[4][1][:600_000] + generate_text("other end", 80_000),
        "b",
    )
    result_df = minhash.find_near_duplicates(
        create_documents_df(
            spark, *EDGE_CASE_DOCUMENTS, long_duplicate_doc, shared_prefix_doc
        )
    )
    expected = [
        (doc_id, len(get_shingles(text, 5)), doc_id, True)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    expected += [
        (9, 149_997, 5, False),
        (10, len(get_shingles(shared_prefix_doc[1], 5)), 10, True),
    ]
    assert_rows(result_df, expected)


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        minhash.find_near_duplicates(create_documents_df(spark), threshold=0)
