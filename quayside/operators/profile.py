"""Data profiling: exact statistics, mergeable sketches and type inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from quayside.functions.columns import column, first_match, total
from quayside.functions.text import is_full_match, trim_whitespace
from quayside.functions.times import parse_time
from quayside.runtime import create_local_df

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# KLL quantile sketch size: the rank error is below 0.1% with 99% confidence.
_KLL_SIZE = 4096

# A leading zero indicates an identifier, which must remain a string.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"


def compute_table_stats(df: DataFrame) -> DataFrame:
    """Return one reconciliation row: ``n_rows``, ``n_nulls``, and ``n_chars`` in string columns."""
    null_flags = [column(name).isNull().cast("int") for name in df.columns]
    string_lengths = [
        F.coalesce(F.length(column(field.name)), F.lit(0))
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    return df.agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum(total(null_flags)), F.lit(0)).alias("n_nulls"),
        F.coalesce(F.sum(total(string_lengths)), F.lit(0)).alias("n_chars"),
    )


def row_checksum(df: DataFrame) -> Column:
    """Return a per-row hash whose sum is an order-independent checksum of the rows.

    Spark's hash functions skip nulls, so each column's null flag is hashed as well.
    """
    values = [column(name) for name in df.columns]
    return F.xxhash64(*values, *(value.isNull() for value in values)).cast(
        "decimal(20,0)"
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and empty counts and the maximum string length per column.

    Each table is scanned once. Equal values are pre-aggregated before the shuffle.
    """
    column_metadata = []
    unpivoted_df = create_local_df(spark, [], "table_no int, index int, value string")
    for table_no, (table_name, df) in enumerate(tables.items()):
        values = []
        for index, field in enumerate(df.schema):
            is_text = isinstance(field.dataType, StringType)
            column_metadata.append((table_no, index, table_name, field.name, is_text))
            value = column(field.name)
            is_binary = isinstance(field.dataType, BinaryType)
            values.append(F.hex(value) if is_binary else value.cast("string"))
        unpivoted_df = unpivoted_df.union(
            df.select(F.lit(table_no), F.posexplode(F.array(*values)))
        )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value = F.col("value")
    counts = (
        unpivoted_df.groupBy("table_no", "index", "value")
        .count()
        .groupBy("table_no", "index")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_counts_if(value.isNull()).alias("n_nulls"),
            F.count(value).alias("n_distinct"),
            sum_counts_if(value == "").alias("n_empty"),
            F.max(F.length(value)).alias("max_chars"),
        )
    )
    metadata_df = create_local_df(
        spark,
        column_metadata,
        "table_no int, index int, table_name string, column_name string, is_text boolean",
    )
    return metadata_df.join(counts, ["table_no", "index"], "left").select(
        "table_name",
        "column_name",
        (F.col("index") + 1).alias("column_no"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_rows", "n_nulls", "n_distinct")
        ),
        F.when(F.col("is_text"), F.coalesce("n_empty", F.lit(0))).alias("n_empty"),
        F.when(F.col("is_text"), F.col("max_chars")).alias("max_chars"),
    )


def estimate_cardinality(
    df: DataFrame, period: Column, overall_label: str = "all"
) -> DataFrame:
    """Compute ``n_values`` and ``approx_distinct`` for every column, per ``period`` and overall.

    The overall estimates merge the per-period sketches, so the table is scanned once.
    """
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("n_values"),
            # Hash the values first: HLL sketches support few types and ignore empty strings.
            F.hll_sketch_agg(
                F.when(column(name).isNotNull(), F.xxhash64(column(name))), _HLL_BITS
            ).alias("sketch"),
        )
        for name in df.columns
    ]
    return (
        df.groupBy(period.alias("_period"))
        .agg(F.array(*sketches).alias("_columns"))
        .select("_period", F.inline("_columns"))
        .withColumn("period", F.explode(F.array("_period", F.lit(overall_label))))
        .groupBy("period", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each key's non-null count ``n_rows`` and a ``quantiles`` array, one per probability.

    Values are integers. Unlike ``percentile_approx``, the sketch preserves full 64-bit precision,
    so every quantile is an actual input value.
    """
    values = df.select(*keys, value.cast("bigint").alias("_value")).dropna(
        subset="_value"
    )
    sketches = values.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.kll_sketch_agg_bigint("_value", _KLL_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(probabilities)))
    return sketches.filter(F.col("n_rows") > 0).select(
        *keys, "n_rows", quantiles.alias("quantiles")
    )


def estimate_split_bounds(df: DataFrame, split_by: str, ranges: int) -> DataFrame:
    """Estimate the ``upper_bound`` of all but the last of ``ranges`` balanced key ranges."""
    if ranges < 2:
        raise ValueError("borders exist only between two or more ranges")
    probabilities = [boundary_no / ranges for boundary_no in range(1, ranges)]
    return (
        estimate_quantiles(df, column(split_by), probabilities)
        .select("n_rows", F.posexplode("quantiles").alias("index", "upper_bound"))
        .select((F.col("index") + 1).alias("border_no"), "n_rows", "upper_bound")
    )


def infer_column_types(
    unpivoted_df: DataFrame, min_match_percent: int = 95
) -> DataFrame:
    """Infer column types from rows of ``column_name`` and string ``value``.

    Proposes the first type that matches at least ``min_match_percent`` of the non-blank values.
    """
    value = F.col("value")
    counts = (
        unpivoted_df.select("column_name", trim_whitespace(value).alias("value"))
        .groupBy("column_name")
        .agg(
            F.count_if(value != "").alias("n_values"),
            F.count_if(is_full_match(value, _INTEGER_PATTERN)).alias("n_integer"),
            F.count_if(is_full_match(value, rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?")).alias(
                "n_decimal"
            ),
            F.count(parse_time(value, "yyyy-MM-dd")).alias("n_date"),
        )
    )
    type_rules = [
        (name, F.col(f"n_{name}") * 100 >= F.col("n_values") * min_match_percent)
        for name in ("integer", "decimal", "date")
    ]
    return counts.filter(F.col("n_values") > 0).withColumn(
        "proposed_type", first_match(type_rules, "string")
    )
