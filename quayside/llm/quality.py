"""Text quality filtering: compute metrics once per document, then apply any number of policies.

`compute_quality_metrics` returns each document's metrics and a bitmask of the rules it fails.
Policies and ablations are then bitwise operations on that narrow table. No Python runs on the
executors, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column, evaluate_once, total
from quayside.llm.rows import select_id_and_text, row_struct

# Equivalent to `rows.WORD_PATTERN` in Java, where the built-in class is much faster than ranges.
_WORD_PATTERN = r"\S+"


@dataclass(frozen=True)
class Rule:
    """A quality rule, where ``fails`` is a SQL predicate over the metric columns.

    ``bit`` must never change, because persisted failure bitmasks depend on it.
    """

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 20 * n_words"),
    Rule(3, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(4, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(5, "few_letters", "100 * n_non_letters > 40 * word_chars"),
    Rule(6, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(7, "many_exclamations", "100 * n_exclamations > 50 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """Reject a document that fails any ``hard`` rule, or more than ``tolerated`` ``soft`` rules."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0
    rules: tuple[Rule, ...] = RULES

    def keeps(self, failures: Column) -> Column:
        hard, soft = (
            failures.bitwiseAND(self._mask(names)) for names in (self.hard, self.soft)
        )
        return (hard == 0) & (F.bit_count(soft) <= self.tolerated)

    def _mask(self, rule_names: Iterable[str]) -> int:
        bit_by_name = {rule.name: rule.bit for rule in self.rules}
        if unknown := sorted(set(rule_names) - set(bit_by_name)):
            raise ValueError(f"policy {self.version} names unknown rules: {unknown}")
        return sum(1 << bit_by_name[name] for name in set(rule_names))


BASE_POLICY = Policy("base-1", hard=("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "standard-1",
    hard=(*BASE_POLICY.hard, "many_symbols", "shouting", "many_exclamations"),
    soft=("repeated_lines", "few_letters", "odd_word_length"),
    tolerated=1,
)


def compute_quality_metrics(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, quality metrics and ``failures``, a bitmask of failed rules.

    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.

    Null or blank text gets zero for every metric and so fails ``too_short``. Long texts are
    processed without truncation, in O(n log n) time. Rows are independent, so null and duplicate
    ids pass through, and empty input produces empty output.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(
            words, F.col("starts"), F.col("last_words")
        ),
    }
    metrics_struct = F.struct(
        *(expr.cast("bigint").alias(name) for name, expr in metrics.items())
    )
    failures = total(
        [F.when(F.expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules]
    )
    return (
        select_id_and_text(docs, id_column, text_column)
        .withColumn(
            "lines",
            evaluate_once(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
            ),
        )
        .withColumn(
            "words", evaluate_once(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
        )
        .withColumn("windows", evaluate_once(_sorted_trigrams(words)))
        .withColumn("starts", evaluate_once(F.col("windows.at")))
        .withColumn("last_words", evaluate_once(F.col("windows.c")))
        .select("id", F.inline(F.array(metrics_struct)))
        .select(F.col("id").alias(id_column), *metrics, failures.alias("failures"))
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    shifted = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    trigrams = F.arrays_zip(*shifted, F.sequence(F.lit(0), n_trigrams - 1).alias("at"))
    return F.when(n_trigrams > 1, F.sort_array(trigrams))


def _count_words_in_repeats(
    words: Column, starts: Column, last_words: Column
) -> Column:
    """Count the words covered by repeated trigrams.

    ``starts`` and ``last_words`` hold the position and last word of each `_sorted_trigrams` entry.
    Spark interprets lambdas without codegen, so they read these flat arrays instead of the trigram
    structs. Last words are compared first because most adjacent trigrams already differ there.
    """

    def equals_next(index: Column) -> Column:
        pos, next_pos = starts[index], starts[index + 1]
        same_prefix = (words[pos + 1] == words[next_pos + 1]) & (
            words[pos] == words[next_pos]
        )
        return (last_words[index] == last_words[index + 1]) & same_prefix

    match_indices = F.filter(F.sequence(F.lit(0), F.size(starts) - 2), equals_next)
    pairs = F.transform(
        match_indices, lambda index: F.array(starts[index], starts[index + 1])
    )
    repeat_starts = F.array_distinct(F.flatten(pairs))
    positions = F.flatten(
        F.transform(repeat_starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(starts.isNull(), 0).otherwise(F.size(F.array_distinct(positions)))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, the ``policy`` version and the ``failed_rules`` names to a metrics table."""
    failed_names = [
        F.when(_has_bit(F.col("failures"), rule), rule.name) for rule in policy.rules
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_names),
        }
    )


def ablate_rules(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Count each rule's failing documents, and the documents and words recovered by disabling it.

    The metrics are pre-aggregated by failure bitmask. Empty input produces no rows.
    """
    failures = F.col("failures")
    rule_effects = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            _has_bit(failures, rule).alias("fails"),
            (
                policy.keeps(failures.bitwiseAND(~(1 << rule.bit)))
                & ~policy.keeps(failures)
            ).alias("decides"),
        )
        for rule in policy.rules
    ]

    def sum_if(condition_column: str, value_column: str) -> Column:
        return F.sum(F.when(F.col(condition_column), F.col(value_column)).otherwise(0))

    return (
        metrics.groupBy("failures")
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("docs", "words", F.inline(F.array(*rule_effects)))
        .groupBy("rule")
        .agg(
            sum_if("fails", "docs").alias("docs_failing"),
            sum_if("decides", "docs").alias("docs_regained"),
            sum_if("decides", "words").alias("words_regained"),
        )
    )


def drop_low_quality(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, with all columns, in one scan without a shuffle."""
    packed_docs = docs.select(row_struct(docs), column(text_column).alias("text"))
    metrics = compute_quality_metrics(packed_docs, policy.rules, id_column="row")
    return metrics.filter(policy.keeps(F.col("failures"))).select("row.*")


def _has_bit(failures: Column, rule: Rule) -> Column:
    return failures.bitwiseAND(1 << rule.bit) != 0
