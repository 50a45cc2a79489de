"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.operators.lookup import lookup_join

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RANK_BLOCKS = 4096


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid column name collisions. Null text becomes empty."""
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    return docs.select(column(id_column).alias("id"), text.alias("text"))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row``. Unpack it with ``select("row.*")``."""
    return F.struct(*map(column, df.columns)).alias("row")


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int, key: str) -> DataFrame:
    """Sample at most ``max_rows`` of the ``n_rows`` input rows, taking the lowest ``key`` hashes.

    Rows are pre-filtered by a hash threshold to keep the final sort small.
    """
    fraction = (2 * max_rows + 100) / max(n_rows, 1)
    return df.filter(uniform(key) < fraction).orderBy(uniform(key)).limit(max_rows)


def with_prefix_sum(
    df: DataFrame, key: str, rank: str, tie_breakers: Sequence[str], value: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per ``key``, ordered by ``rank``.

    Ranks must be spread over an interval a few units wide. Rows are sorted only within narrow rank
    blocks, and only the block totals are combined per key, so skewed keys are safe.
    The key must not be null. ``df`` is scanned twice.
    """
    blocked = df.withColumn("_block", F.floor(F.col(rank) * _RANK_BLOCKS))
    key_window = Window.partitionBy(key).orderBy("_block")
    block_totals = (
        blocked.groupBy(key, "_block")
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_earlier", F.sum("_sum").over(key_window) - F.col("_sum"))
    )
    block_window = (
        Window.partitionBy(key, "_block")
        .orderBy(rank, *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col("_earlier") + F.sum(value).over(block_window) - F.col(value)
    # Force a sort-merge join. The block totals are partitioned by key, so broadcasting the input
    # rows would put all of a key's rows in a single task.
    joined = blocked.join(block_totals.hint("merge"), [key, "_block"])
    return joined.select(*df.columns, prefix_sum.alias("before"))


def select_and_replicate(
    docs: DataFrame, key: Column, copy_counts: DataFrame, prefer: Column
) -> DataFrame:
    """Select a small subset of documents and replicate them, with their columns unchanged.

    ``copy_counts`` has one row per ``key`` with a positive number of ``copies``. Documents that
    share a key are deduplicated first, keeping the one with the highest ``prefer`` value.
    """
    keyed_docs = docs.select(key.alias("key"), prefer.alias("prefer"), row_struct(docs))
    selected_docs = (
        lookup_join(keyed_docs, copy_counts, ["key"], "prefer", "inner", few_match=True)
        .groupBy("key", "copies")
        .agg(F.max_by("row", F.struct("prefer")).alias("row"))
    )
    return replicate_rows(selected_docs, F.col("copies"))


def replicate_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times and unpack the struct created by `row_struct`."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    return df.select("row", exploded_copies).select("row.*")
