from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    measure_shuffle_ratio,
)
from tests.llm.test_packing import assert_valid_windows
from tests.llm.test_toxicity import LABEL_SCHEMA, make_labelled_rows
from tests.support import assert_rows, to_multiset, create_df

STAGES = dict(corpus_pipeline.STAGES)
ORIGINAL_TEXT = generate_text("original", 300)
# "zog" is a synthetic toxic word. Document 31 survives deduplication because 30 is removed first.
SYNTHETIC_DOCUMENTS = [
    (30, ORIGINAL_TEXT + " zog", "A"),
    (31, ORIGINAL_TEXT, "A"),
    (32, apply_random_edits(ORIGINAL_TEXT, 1, 2), "A"),
    (33, generate_text("shouted", 90).upper(), "A"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir, (rows, labels) = tmp_path_factory.mktemp("corpus"), make_labelled_rows()
    create_df(spark, DOCUMENT_SCHEMA, *rows, *SYNTHETIC_DOCUMENTS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, LABEL_SCHEMA, *labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_packed_output_reflects_all_pipeline_stages(spark, folder, configure):
    # Simulate a corpus where every table is too large to broadcast.
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert_valid_windows(chunks, 4096)
    copy_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert {doc_id: count for doc_id, count in copy_counts.items() if doc_id < 100} == {
        31: 3
    }
    # Upsampling source A adds 600 words, so the other source drops 10 of its 150 clean documents.
    assert Counter(
        (doc_id % 4 > 0, count)
        for doc_id, count in copy_counts.items()
        if doc_id >= 100
    ) == {(True, 1): 140}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("toxicity", [1, 2, 3, 4, 5, 6, 6, 7, 7, None, None, 8, 31, 32, 33]),
        ("quality_rules", [5, 6, 6, 7, 7, None, 8, 30, 31, 32]),
        ("near_dedup", [1, 2, 3, 4, 5, 6, 7, None, None, None, 8, 30, 33]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, folder, stage, kept):
    docs_df = create_documents_df(
        spark, *EDGE_CASE_DOCUMENTS, *SYNTHETIC_DOCUMENTS, (None, "zog", None)
    )
    result_df = STAGES[stage](spark, docs_df, folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and not to_multiset(rows) - to_multiset(
        docs_df
    )
    assert Counter(row.doc_id for row in rows) == Counter(kept)


def test_mixing_upsamples_edge_case_rows_unchanged(spark, folder):
    docs_df = create_documents_df(
        spark,
        *EDGE_CASE_DOCUMENTS[:5],
        *[(6, "said twice", "a")] * 2,
        *EDGE_CASE_DOCUMENTS[7:],
    )
    mixed_df = STAGES["mixing"](spark, docs_df, folder)
    assert mixed_df.columns == ["doc_id", "text", "source", *CLASHING_COLUMNS]
    assert_rows(
        mixed_df.filter("NOT source <=> 'b'"),
        docs_df.filter("NOT source <=> 'b'").collect() * 3,
    )


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert_rows(STAGES[stage](spark, create_documents_df(spark), folder), [])


def test_near_dedup_shuffles_only_documents_with_duplicates(
    spark, folder, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    unique_docs = [
        (doc_id, generate_text(doc_id, 12_000), "a") for doc_id in range(100)
    ]
    original_docs = [
        (doc_id, generate_text(doc_id, 100), "a") for doc_id in range(100, 260)
    ]
    near_duplicates = [
        (doc_id + 1000, apply_random_edits(text, doc_id, 1), "a")
        for doc_id, text, _ in original_docs
    ]

    def deduplicate(df):
        deduplicated_df = STAGES["near_dedup"](spark, df, folder)
        assert_rows(
            deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in range(260)]
        )
        return deduplicated_df

    docs_df = create_documents_df(
        spark, *unique_docs, *original_docs, *near_duplicates
    ).repartition(8)
    assert measure_shuffle_ratio(docs_df, deduplicate, monkeypatch) < 0.6
