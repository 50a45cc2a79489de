import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.llm import quality
from quayside.sources.parquet import read_dataset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    get_sample_dir,
    split_words,
)
from tests.support import assert_rows, get_query_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_and_random_texts(spark):
    rng, fragments = random.Random(4), [
        "a",
        "b",
        "A",
        "😀#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)), "a")
        for doc_id in range(10, 600)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (9, "again " * 100_000, "a")]
    metrics_df = quality.compute_quality_metrics(create_documents_df(spark, *rows))
    assert_rows(
        metrics_df.select(BASE_COLUMNS),
        [(doc_id, *measure(text)) for doc_id, text, _ in rows],
    )


def test_splits_words_on_ascii_whitespace_only_and_preserves_edge_case_rows(spark):
    chars = [
        *map(chr, range(0x100)),
        "\u0301",
        "\u2003",
        "\u2028",
        "\u3000",
        "字",
        "𝐀",
        "😀",
    ]
    rows = [(7, f"a{char}b\n{char}\n{char}", "a") for char in chars] + [
        (None, None, "a")
    ] * 2

    def count_non_letters(text):
        return sum(
            unicodedata.category(char)[0] not in "LM"
            for char in "".join(split_words(text))
        )

    assert_rows(
        quality.compute_quality_metrics(create_documents_df(spark, *rows)).select(
            *BASE_COLUMNS, "n_non_letters"
        ),
        [(doc_id, *measure(text), count_non_letters(text)) for doc_id, text, _ in rows],
    )


def test_repeat_count_avoids_higher_order_functions_over_all_ngrams(spark, capsys):
    plan = get_query_plan(
        quality.compute_quality_metrics(
            create_documents_df(spark, *EDGE_CASE_DOCUMENTS[:4])
        ),
        capsys,
    )
    lambda_lines = [line for line in plan.splitlines() if "lambdafunction" in line]
    assert lambda_lines and not any("windows#" in line for line in lambda_lines)


def test_policies_and_ablations_need_only_persisted_metrics(spark, root):
    clean_text = generate_text(1, 80)
    texts = [
        clean_text,
        generate_text(2, 9),
        clean_text.upper(),
        clean_text.replace(" ", " | "),
        generate_text(3, 9).upper(),
    ]
    quality.compute_quality_metrics(
        create_numbered_documents_df(spark, texts)
    ).write.parquet(root)
    metrics_df = spark.read.parquet(root)
    reasons = ["", "too_short", "shouting", "many_symbols", "too_short,shouting"]
    assert_rows(
        quality.apply_policy(metrics_df).select(
            "doc_id", "failed_rules", "kept", "policy"
        ),
        [
            (doc_id, reason, not reason, "standard-1")
            for doc_id, reason in enumerate(reasons)
        ],
    )
    base_policy_df = quality.apply_policy(metrics_df, quality.BASE_POLICY)
    assert_rows(base_policy_df.filter("kept").select("doc_id"), [(0,), (2,), (3,)])
    assert_rows(
        quality.ablate_rules(metrics_df).filter("docs_failing > 0"),
        [("too_short", 2, 1, 9), ("shouting", 2, 1, 80), ("many_symbols", 1, 1, 159)],
    )


def test_standard_policy_allows_at_most_one_soft_failure(spark):
    keep_exprs = [
        quality.STANDARD_POLICY.keeps(F.lit(failure_mask))
        for failure_mask in (0b10000, 0b110000)
    ]
    assert_rows(spark.range(1).select(keep_exprs), [(True, False)])


def test_rejects_unknown_rules_and_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.Policy("v", ("no_such_rule",)).keeps(F.lit(0))
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(
            create_documents_df(spark),
            [*quality.RULES, quality.Rule(0, "twin", "true")],
        )


def test_filter_runs_in_single_pass_without_shuffle_or_python_udfs(spark, capsys):
    plan = get_query_plan(
        quality.drop_low_quality(create_documents_df(spark, *EDGE_CASE_DOCUMENTS[:4])),
        capsys,
    )
    assert (
        not re.search("Exchange|Python|Arrow", plan) and plan.count("sort_array") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        quality.ablate_rules(
            quality.compute_quality_metrics(create_documents_df(spark))
        ),
        [],
    )


def test_verdicts_match_labels_for_samples_meeting_min_length(spark):
    docs_df, labels_df = (
        read_dataset(spark, get_sample_dir(), name) for name in ("documents", "labels")
    )
    verdicts_df = quality.apply_policy(quality.compute_quality_metrics(docs_df)).join(
        labels_df, "doc_id"
    )
    matches_label = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    assert (
        verdicts_df.filter("n_words >= 50").agg(F.avg(matches_label)).first()[0] > 0.99
    )
