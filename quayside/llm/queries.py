"""Predefined queries for the training-data operators, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    embedding_dedup,
    html_extraction,
    licenses,
    minhash,
    mixing,
    packing,
    quality,
    toxicity,
)
from quayside.llm.url_filter import UrlRule, classify_urls
from quayside.runtime import ensure_parallelism
from quayside.sources.parquet import read_dataset

SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|$)|[^<>]*>)"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_dataset(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels are used for evaluation and never for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return minhash.find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words sampled per document, with source weights cycling 5, 2, 1."""
    return mixing.plan_mix(
        read_dataset(spark, data_dir, "documents"),
        mixing.cycled_weights(SOURCE_WEIGHTS),
        mixing.word_count(F.col("text")),
        max_copies=MAX_COPIES,
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using wrapper induction over all pages of the same host."""
    return html_extraction.extract_main_text(
        ensure_parallelism(read_dataset(spark, data_dir, "pages"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by their nearest labelled examples, which are listed as evidence."""
    scores = toxicity.score_toxicity(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.to_json("evidence").alias("evidence"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by the URL rules, falling back to its host's rate of low-quality pages."""
    page_texts = ensure_parallelism(read_dataset(spark, data_dir, "pages")).select(
        F.struct("page_id", "url").alias("page"),
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
    )
    metrics = quality.compute_quality_metrics(page_texts, id_column="page").select(
        "page.*", "n_words", "failures"
    )
    is_low_quality = F.when(
        F.col("n_words") > 0, ~quality.STANDARD_POLICY.keeps(F.col("failures"))
    )
    return classify_urls(metrics, is_low_quality, URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and standard policy."""
    metrics = quality.compute_quality_metrics(
        read_dataset(spark, data_dir, "documents")
    )
    return quality.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "failures", "failed_rules", "policy"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most restrictive license declared in each document and its permitted usage."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        *("doc_id", "license", "usage"),
        F.array_join("families", ",").alias("families"),
        F.to_json("findings").alias("findings"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(vectors, threshold=0.93)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the corpus mix and return chunk positions."""
    return piece_checksums(read_documents(spark, data_dir))


def piece_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return the chunks, replacing their token ids with a CRC32 checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_by_mixture(docs, tokenizer_path, END_ID, WINDOW).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "source", "copy"),
    )
