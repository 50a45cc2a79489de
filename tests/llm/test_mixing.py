from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm.mixing import (
    cycled_weights,
    mix_documents,
    named_weights,
    plan_mix,
    word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    measure_shuffle_ratio,
    split_words,
)
from tests.support import assert_rows, create_df
from tests.test_skew import get_max_partition_fraction

WEIGHTS = (5, 2, 1)


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {source: WEIGHTS[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in shares
            if shares[source] > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_valid_plan(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_plan_meets_redistributed_targets_regardless_of_partitioning(spark):
    doc_counts = {
        "B": 5,
        "a": 300,
        "b": 4000,
        "é": 420,
        "\uffff": 900,
        "😀": 1,
        None: 700,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(doc_id, source, 1 + doc_id % 37) for doc_id, source in enumerate(sources)]
    docs_df = create_df(spark, "doc_id bigint, source string, n int", *rows)
    plan_rows = plan_mix(docs_df, cycled_weights(WEIGHTS), F.col("n")).collect()
    assert_valid_plan(plan_rows)
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(7), cycled_weights(WEIGHTS), F.col("n")
    )
    assert_rows(
        repartitioned_plan_df.select("doc_id", "copies"),
        [(row.doc_id, row.copies) for row in plan_rows],
    )


def test_sample_matches_budget_and_is_weighted_by_preference(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = spark.range(40_000).selectExpr("id AS doc_id", "'only' AS source")
    preference = F.when(F.col("doc_id") < 4, 1000).otherwise(F.col("doc_id") % 4)
    plan_df = plan_mix(
        docs_df, named_weights({"only": 1}), F.lit(1), preference, budget=52_000
    )
    plan_rows = plan_df.collect()
    assert sum(row.copies for row in plan_rows) == 52_000
    assert all(row.copies == 2 for row in plan_rows if row.doc_id < 4)
    upsampled_counts = Counter(row.doc_id % 4 for row in plan_rows if row.copies == 2)
    assert [upsampled_counts[i] / 10_000 for i in range(4)] == pytest.approx(
        [0, 0.2, 0.4, 0.6], abs=0.02
    )
    assert get_max_partition_fraction(plan_df) < 0.2


def test_handles_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark, *EDGE_CASE_DOCUMENTS, (9, None, "without words")
    )
    plan_rows = plan_mix(
        docs_df, cycled_weights(WEIGHTS), word_count(F.col("text"))
    ).collect()
    assert_valid_plan(plan_rows)
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ] + [(9, 0)]
    assert_rows([(row.doc_id, row.size) for row in plan_rows], expected_sizes)


def test_excludes_source_without_weight_even_when_under_budget(spark):
    docs_df = create_documents_df(spark, (1, "x", None), (2, "x", "unnamed"))
    plan_df = plan_mix(docs_df, named_weights({None: 2}), F.lit(1), budget=10)
    assert_rows(plan_df.select("doc_id", "target", "copies"), [(1, 3, 3), (2, 0, 0)])


def test_mixed_document_counts_match_plan(spark):
    # Long documents leave budget gaps to fill, and source d's cutoff falls among duplicate rows.
    rows = [
        (i, generate_text(i, i % 9 if i % 7 else 400), "abc"[i % 3])
        for i in range(10, 400)
    ]
    docs_df = create_documents_df(
        spark, *rows, *[(0, generate_text(0, 70), "d")] * 60, *EDGE_CASE_DOCUMENTS[:4]
    )
    composite_key = F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("source", F.lit(0), "text")
    )
    source_weight = cycled_weights(WEIGHTS)
    plan_df = plan_mix(
        docs_df.withColumn("doc_id", composite_key),
        source_weight,
        word_count(F.col("text")),
    )
    expected_ids = [
        (row.doc_id.id,) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert expected_ids.count((0,)) % 60
    assert_rows(mix_documents(docs_df, source_weight).select("doc_id"), expected_ids)


def test_avoids_shuffling_text_when_plan_cannot_be_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = create_documents_df(
        spark, *((i, generate_text(i, 500), "abc"[i % 3]) for i in range(1500))
    )
    source_weight = cycled_weights(WEIGHTS)
    assert (
        measure_shuffle_ratio(
            docs_df, lambda df: mix_documents(df, source_weight), monkeypatch
        )
        < 0.15
    )
