"""Helpers for building small test corpora. All words and texts are synthetic."""

import os
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from quayside.operators import lookup
from quayside.runtime import materialize
from tests.support import create_df, get_shuffle_write_bytes

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = [
    *(
        "id",
        "row",
        "key",
        "copy",
        "copies",
        "size",
        "rank",
        "score",
        "kept",
        "failures",
        "words",
    ),
    *(
        "n_words",
        "text_hash",
        "toxic",
        "host",
        "bucket",
        "position",
        "_salt",
        "_key0",
        "a.b",
    ),
]


def get_sample_dir(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def generate_text(seed, n_words, vocab_size=20_000):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def _make_word(word_id):
    return "".join(
        "ba ke li mo nu pa re si to vu".split()[int(digit)] for digit in str(word_id)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\v\f", None),
    (4, "one", None),
    (5, generate_text("long", 150_000), "b"),
    (6, generate_text("repeated", 80), "b"),
    (6, generate_text("repeated", 80), "b"),
    (7, generate_text("first of an id", 70), "a"),
    (7, generate_text("second of an id", 60), "c"),
    (None, generate_text("no id", 90), "c"),
    (None, None, None),
    (
        8,
        "Été\u00a0😀 a\u0301 \0 İ\u2028x\x1cy\x85z <|endoftext|> "
        + generate_text("odd", 60),
        "",
    ),
]


def create_documents_df(spark, *rows):
    return with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, *rows))


def create_numbered_documents_df(spark, texts):
    return create_df(spark, "doc_id bigint, text string", *enumerate(texts))


def with_clashing_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def measure_shuffle_ratio(docs_df, operator, monkeypatch):
    """Return the operator's shuffle bytes relative to a full shuffle, with a tiny broadcast limit."""
    monkeypatch.setattr(lookup, "_broadcast_limit", lambda spark: 8192)
    spark = docs_df.sparkSession
    docs_df = materialize(docs_df)
    shuffle_bytes = []
    for transform in (operator, lambda df: df.repartition("doc_id")):
        bytes_before = get_shuffle_write_bytes(spark)
        transform(docs_df).write.format("noop").mode("overwrite").save()
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    return shuffle_bytes[0] / shuffle_bytes[1]


def find_connected_components(node_ids, edges):
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(node_ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
