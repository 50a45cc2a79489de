"""Pipeline that turns raw documents into packed training windows.

Filters out toxic and low-quality documents, then removes near duplicates. The remaining documents
are resampled to the target source weights and packed into 4096-token windows.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return input rows with every column unchanged, regardless of its name.
Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import minhash, mixing, quality, queries, toxicity
from quayside.runtime import materialize_result, ensure_parallelism
from quayside.sources.parquet import read_dataset


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using the labels in ``sf_dir``. Null text is treated as empty."""
    labelled_docs = queries.read_documents(spark, sf_dir)
    labels = queries.read_training_labels(spark, sf_dir)
    return toxicity.drop_toxic(
        ensure_parallelism(docs), labels, labelled_docs=labelled_docs
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default quality policy. Null and empty texts are dropped as too short."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Duplicate rows are kept once. Rows with no words or no id never match other rows.
    """
    return minhash.drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight."""
    weights = mixing.cycled_weights(queries.SOURCE_WEIGHTS)
    return mixing.mix_documents(docs, weights, max_copies=queries.MAX_COPIES)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into windows that each preserve the source mix, and return the segments.

    The ``copy`` column distinguishes repeated documents.
    """
    return queries.piece_checksums(ensure_parallelism(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
