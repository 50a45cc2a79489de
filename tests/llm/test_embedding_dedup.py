import numpy as np
import pytest

from quayside.llm.embedding_dedup import (
    Quantizer,
    SimilaritySearch,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import find_connected_components, with_clashing_columns
from tests.support import assert_rows, create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_similarity(base_vectors, cosines, rng):
    orthogonal = rng.normal(size=base_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - base_vectors * (orthogonal * base_vectors).sum(axis=1, keepdims=True)
    )
    return base_vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


@pytest.mark.parametrize(
    ("dimensions", "cosine"), [(3, 0.93), (64, 0.93), (64, 0.3), (300, 0.93)]
)
def test_cosine_estimates_are_unbiased_and_match_predicted_stddev(dimensions, cosine):
    rng, z_scores = np.random.default_rng(2), []
    for seed in range(10):
        quantizer = Quantizer(dimensions, seed)
        base_vectors = normalize_vectors(rng.normal(size=(200, dimensions)))
        left, right = map(
            quantizer.encode,
            (base_vectors, make_vectors_at_similarity(base_vectors, cosine, rng)),
        )
        estimates = np.diag(quantizer.estimates(left, right))
        z_scores += list(
            (estimates - cosine) / quantizer.deviations(left, right, cosine)
        )
    assert abs(np.mean(z_scores)) < 0.15 and 0.8 < np.std(z_scores) < 1.1


def test_comparisons_per_row_grow_sublinearly_with_group_size():
    search = SimilaritySearch(0.93, 5.0, 1e-4, 2048, 0)
    assert search.tables(5_000) == (1, 0)
    n_tables, n_bits = search.tables(100_000_000)
    assert n_tables < 100 and n_tables / 2**n_bits < 0.001


@pytest.mark.parametrize("tile_rows", [12, 300], ids=["cells", "tiles"])
def test_near_duplicates_match_brute_force(spark, tile_rows, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(500, 32)))
    near_threshold = make_vectors_at_similarity(
        base_vectors[:300], rng.uniform(0.91, 0.95, (300, 1)), rng
    )
    dense_cluster = make_vectors_at_similarity(
        base_vectors[[0] * 60], rng.uniform(0.95, 0.99, (60, 1)), rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold * 7,
            dense_cluster,
            base_vectors[[1] * 5],
            near_threshold[:9],
        ]
    )
    labels = np.arange(len(vectors)) % 10 == 9
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist())
    result_df = find_near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, *rows), tile_rows=tile_rows
    )
    assert_rows(
        result_df,
        [
            (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
            for i in component_ids
        ],
    )
    assert (SimilaritySearch(0.93, 5.0, 1e-4, tile_rows, 0).tables(780)[1] > 0) == (
        tile_rows == 12
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=10)
    ]
    singletons += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(None, [1.0, 2.0], 1), (33, [1.0, 2.0], 2)]
    duplicates = [(1, [1.0, 2.0], 1)] * 2 + [
        (2, [1e200, 2e200], 1),
        (3, [1e-200, 2e-200], 1),
    ]
    vectors_df = with_clashing_columns(
        create_df(spark, VECTOR_SCHEMA, *singletons, *duplicates)
    )
    result_df = find_near_duplicate_vectors(vectors_df)
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons] + [
        (vec_id, 3, 1, vec_id == 1) for vec_id, *_ in duplicates
    ]
    assert_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA)), [])
