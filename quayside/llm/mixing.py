"""Mix sources to target weights using Pareto order sampling.

Based on Rosén, "On sampling with probability proportional to size" (1997). Each document is first
replicated by the integer part of its source's sampling rate. To fill the remainder of the target,
documents are ranked by random odds divided by their inclusion odds, and selected in that order
until the sample reaches its fixed size. No Python runs on the executors, and texts are sampled and
replicated within their partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import column, evaluate_once
from quayside.llm.rows import (
    WORD_PATTERN,
    replicate_rows,
    select_and_replicate,
    uniform,
    row_struct,
    with_prefix_sum,
)
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name; the key None matches rows with a null source."""
    matches = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to the sources, ordered by name."""
    return F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    size: Column,
    preference: Column | None = None,
    budget: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weight`` is an expression over a source's ``source``, ``source_size`` and ``source_no``
    (zero-based, ordered by name, nulls last). ``budget`` defaults to the sum of all sizes and is
    allocated by weight. Each target is capped at ``max_copies`` times the source's size, and the
    excess is redistributed to the other sources by weight.

    ``size`` and ``preference`` are expressions over ``docs``. The probability of an extra copy is
    proportional to the preference, by default log(1 + size), which downweights short fragments.
    The sample size is fixed in units of ``size``, so each source is within one document of its
    target unless it runs out of documents with a positive preference. Pass ``F.lit(1)`` as ``size``
    to sample by document count.

    Returns one row per input row: id, ``source``, ``size``, ``source_size``, ``target``,
    ``inclusion`` (the probability of an extra copy), ``copies`` and ``taken``. The random draw
    depends only on the seed, ids and sizes, not on partitioning. Null is treated as its own source.
    Null or negative sizes, preferences and weights count as 0. Rows with a null or duplicate id are
    sampled individually, with identical rows ranked consecutively. Empty input returns an empty
    plan.
    """
    sized_docs = docs.select(
        column(id_column).alias("id"),
        column(source_column).cast("string").alias("source"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        (F.lit(None) if preference is None else F.greatest(preference, F.lit(0)))
        .cast("double")
        .alias("preference"),
    )
    sized_docs = materialize(sized_docs).withColumn(
        "preference", F.coalesce("preference", F.log1p("size"))
    )
    return (
        _sample(sized_docs, weight, budget, max_copies, seed)
        .withColumn("copies", F.col("whole_copies") + F.col("drawn").cast("bigint"))
        .select(
            F.col("id").alias(id_column),
            *("source", "size", "source_size", "target", "inclusion", "copies"),
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def _sample(
    sized_docs: DataFrame,
    weight: Column,
    budget: float | None,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Add per-source statistics, the ``rank`` and the ``drawn`` flag to each row."""
    source_stats = sized_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference")).alias("mass"),
    )
    targets = _allocate_budget(source_stats, weight, budget, max_copies)
    return _select_by_rank(
        _add_pareto_rank(lookup_join(sized_docs, targets, ["source"], "id"), seed)
    )


def _allocate_budget(
    source_stats: DataFrame, weight: Column, budget: float | None, max_copies: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, given one row per source.

    Assuming the first k sources to saturate are at capacity gives a candidate allocation per unit
    of weight (``level``) for the others. The actual level is the maximum over all k.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(F.try_divide("most", "weight"), "source_no")
    saturated_size = F.sum("most").over(saturation_window) - F.col("most")
    saturated_weight = F.sum("weight").over(saturation_window) - F.col("weight")
    total_budget = (
        F.sum("source_size").over(global_window) if budget is None else F.lit(budget)
    )
    level = F.try_divide(
        total_budget - saturated_size,
        F.sum("weight").over(global_window) - saturated_weight,
    )
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(
        0
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    return (
        source_stats.withColumn(
            "source_no",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("most", capacity)
        .withColumn("level", level)
        .withColumn(
            "target",
            F.least("most", F.col("weight") * F.max("level").over(global_window)),
        )
        .withColumn("whole_copies", F.floor(sampling_rate))
        .withColumn(
            "rest", F.col("target") - F.col("whole_copies") * F.col("source_size")
        )
        .drop("weight", "most", "level")
    )


def _add_pareto_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add ``inclusion`` and a ``rank`` that orders each source's rows by the Pareto odds ratio.

    The ratio is mapped to the unit interval, where it is roughly uniform. Documents with inclusion
    probability 1 rank below that interval, and those with probability 0 rank above it.
    """

    def odds(probability: Column) -> Column:
        return probability / F.greatest(1 - probability, F.lit(1e-15))

    raw_inclusion = F.try_divide(F.col("rest") * F.col("preference"), F.col("mass"))
    inclusion = F.col("inclusion")
    draw = uniform("id", "size", F.lit(seed))
    odds_ratio = (
        odds(draw) / odds(inclusion) * odds(F.col("rest") / F.col("source_size"))
    )
    rank = (
        F.when(inclusion >= 1, draw - 1)
        .when(inclusion <= 0, draw + 1)
        .otherwise(1 - 1 / (1 + odds_ratio))
    )
    capped_inclusion = F.least(F.coalesce(raw_inclusion, F.lit(0.0)), F.lit(1.0))
    return df.withColumn("inclusion", capped_inclusion).withColumn("rank", rank)


def _select_by_rank(ranked: DataFrame) -> DataFrame:
    """Flag documents as ``drawn`` in rank order while they fit the source's remaining budget.

    One long document could leave a large shortfall, so a second pass fills it in the same order
    from the documents that are no larger than the shortfall.
    """
    size = F.col("size")
    prefix_sum = F.col("before")
    is_eligible = F.col("inclusion") > 0
    first_pass = materialize(
        with_prefix_sum(ranked, "source_no", "rank", ["id", "size"], "size")
        .withColumn("drawn", is_eligible & (prefix_sum + size <= F.col("rest")))
        .drop("before")
    )
    shortfall = F.max("rest") - F.sum(F.when(F.col("drawn"), size).otherwise(0))
    shortfalls = first_pass.groupBy("source_no").agg(shortfall.alias("gap"))
    fits_shortfall = is_eligible & ~F.col("drawn") & (size <= F.round("gap"))
    candidates = lookup_join(first_pass, shortfalls, ["source_no"], "id").withColumn(
        "offer", F.when(fits_shortfall, size).otherwise(0)
    )
    return with_prefix_sum(
        candidates, "source_no", "rank", ["id", "size"], "offer"
    ).withColumn(
        "drawn",
        F.col("drawn") | fits_shortfall & (prefix_sum + size / 2 <= F.col("gap")),
    )


def mix_documents(
    docs: DataFrame,
    weight: Column,
    budget: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Sample and replicate rows as in `plan_mix`, sized by word count, with columns unchanged.

    A rank can be recomputed from the row alone, which avoids joining the plan to the texts: a
    second scan compares each rank with a per-source cutoff, the rank of the first rejected
    document. Only the few documents selected beyond the cutoff need a lookup.

    Copies keep their id. Rows are keyed by id, source and text, so null and duplicate ids are safe;
    rows that match on all three are treated as interchangeable.
    """
    text = column(text_column)
    source = column(source_column)
    key = F.struct(
        column(id_column).alias("id"), F.xxhash64(source, F.lit(0), text).alias("hash")
    )
    sized_docs = docs.select(
        key.alias("id"),
        source.cast("string").alias("source"),
        evaluate_once(word_count(text).cast("bigint")).alias("size"),
        row_struct(docs),
    ).withColumn("preference", F.log1p("size"))
    plan = materialize(
        _sample(materialize(sized_docs.drop("row")), weight, budget, max_copies, seed)
    )
    rejected_rank = F.when(F.col("drawn"), math.inf).otherwise(F.col("rank"))
    cutoffs = plan.groupBy("source", "source_size", "mass", "rest", "whole_copies").agg(
        F.min(rejected_rank).alias("cut")
    )
    is_below_cutoff = F.col("rank") < F.col("cut")
    extra_copy_counts = (
        lookup_join(
            plan.filter("drawn"), cutoffs.select("source", "cut"), ["source"], "id"
        )
        .filter(~is_below_cutoff)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("copies"))
    )
    ranked = _add_pareto_rank(lookup_join(sized_docs, cutoffs, ["source"], "id"), seed)
    base_sample = replicate_rows(
        ranked, F.col("whole_copies") + is_below_cutoff.cast("bigint")
    )
    return base_sample.union(
        select_and_replicate(docs, key, extra_copy_counts, prefer=F.lit(0))
    )
