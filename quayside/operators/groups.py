"""Per-key operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import column, quoted
from quayside.runtime import parallelism

# An aggregate function that can merge its own partial results (e.g. sum, min, max) and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]

_SALT_BUCKETS = 4096
# Ordered groups are split into blocks of 2**12 consecutive positions.
_BLOCK_BITS = 12


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_columns = [quoted(name) for name in rows.columns if name not in keys]
    if not value_columns:
        return rows.distinct()
    latest = F.max_by(F.struct(*value_columns), F.struct(*map(quoted, order)))
    return (
        rows.groupBy(*map(quoted, keys))
        .agg(latest.alias("_newest"))
        .select(*map(quoted, keys), "_newest.*")
        .select(*map(quoted, rows.columns))
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return _join_on_keys(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no null-safe match in ``keys``; the complement of `semi_join`."""
    return _join_on_keys(rows, keys, "left_anti")


def _join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    aliases = [f"_key_{index}" for index in range(len(keys.columns))]
    conditions = [
        column(name).eqNullSafe(F.col(alias))
        for name, alias in zip(keys.columns, aliases)
    ]
    return rows.join(keys.toDF(*aliases), conditions, how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], row_id: str, **totals: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row, such as ``size=(F.sum, F.lit(1))``.

    Groups are salted by ``row_id`` to avoid skew: the window sees only one subtotal per salt, and
    results are joined back on key and salt. Keys must not be null. ``rows`` is read twice.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), F.lit(_SALT_BUCKETS))
    )
    subtotals = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = subtotals.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted_df.join(group_totals, [*keys, "_salt"]).select(*rows.columns, *totals)


def with_row_numbers(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add the 1-based row number ``position`` within each group and the group size ``n_positions``.

    Rows are sorted by the integer column ``order`` and numbered within blocks of adjacent values,
    so only block sizes are summed across a group. Keys must not be null. ``rows`` is read twice.
    """
    bucketed_df = rows.withColumn("_block", F.shiftright(order, _BLOCK_BITS))
    group_window = Window.partitionBy(*keys)
    block_offsets = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size"),
        )
        .withColumn("n_positions", F.sum("_size").over(group_window))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    return bucketed_df.join(block_offsets, [*keys, "_block"]).select(
        *rows.columns,
        (F.col("_before") + block_row_number).alias("position"),
        "n_positions",
    )


def collapse_consecutive_runs(
    rows: DataFrame, keys: Sequence[str], position_column: str
) -> DataFrame:
    """Collapse each key's runs of consecutive integer positions into one row (gaps and islands).

    Returns the keys, plus ``first`` and ``last`` structs with the non-key columns of each run's
    first and last rows. Positions must be unique per key; null keys compare equal. Runs are found
    within blocks of positions, and only those touching a block boundary are then merged.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name != position_column
    ]
    record = F.struct(position_column, *value_columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_column)
    partial_runs = (
        rows.withColumn("_block", F.shiftright(position_column, _BLOCK_BITS))
        .withColumn("_run", F.col(position_column) - F.row_number().over(block_window))
        .groupBy(*keys, "_block", "_run")
        .agg(F.min(record).alias("first"), F.max(record).alias("last"))
    )

    start = F.col("first")[position_column]
    stop = F.col("last")[position_column] + 1
    on_boundary = (start % (1 << _BLOCK_BITS) == 0) | (stop % (1 << _BLOCK_BITS) == 0)
    merge_window = Window.partitionBy(*keys, "_inner").orderBy(start)
    return (
        partial_runs.withColumn("_inner", F.when(~on_boundary, start))
        .withColumn("_run", stop - F.sum(stop - start).over(merge_window))
        .groupBy(*keys, "_inner", "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def explode_range(
    rows: DataFrame, start_column: str, end_column: str, output_column: str
) -> DataFrame:
    """Explode an inclusive integer range into one row per value, dropping the two bound columns.

    Ranges are split into blocks and repartitioned, so no single task explodes a very long range.
    """
    passthrough = [
        name for name in rows.columns if name not in (start_column, end_column)
    ]
    block_size = 1 << _BLOCK_BITS
    block_end = F.least(F.col("_start") + (block_size - 1), F.col(end_column))
    return (
        rows.filter(F.col(start_column) <= F.col(end_column))
        .withColumn(
            "_start",
            F.explode(
                F.sequence(start_column, end_column, F.lit(block_size).cast("bigint"))
            ),
        )
        .repartition(parallelism(rows.sparkSession), *passthrough, "_start")
        .select(
            *passthrough,
            F.explode(F.sequence("_start", block_end)).alias(output_column),
        )
    )
