"""A lookup join that avoids unnecessary shuffles and salts hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from quayside.functions.columns import column, unique_column_name, total
from quayside.runtime import materialize

_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 48
# Any key beyond this limit accounts for at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_SALTS_PER_PARTITION = 8
_SAMPLE_FRACTION = 0.01
# The Bloom filter is built from Spark bitmaps of 2**15 bits each. Each key sets three bits in one
# bitmap. At the minimum bits per key, the false positive rate is about 50%.
_BITMAP_WIDTH = 15
_BLOOM_HASH_COUNT = 3
_FEWEST_BITS_PER_KEY, _MOST_BITS_PER_KEY = 2, 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    few_match: bool = False,
) -> DataFrame:
    """Join the lookup ``table`` to ``rows`` on ``keys`` using null-safe equality.

    The table is materialized once and its size estimated. Up to 32 MB, it is broadcast to avoid
    shuffling ``rows``. Otherwise both sides are shuffled, and each hot key is salted in proportion
    to its row count. ``row_id`` is a column that varies within a key, or one of the join keys if
    there is no skew. ``how`` selects a left, inner, semi or anti join.

    Use ``few_match`` for wide rows that are mostly unmatched. If a Bloom filter of the keys fits
    in 32 MB (about 130 million keys), only the rows that pass it are shuffled. The result is the
    same, but a left or anti join then scans ``rows`` one extra time.
    """
    observation = Observation()
    row_bytes = (
        total([_estimate_field_bytes(field) for field in table.schema])
        + _BYTES_PER_ENTRY
    )
    size_metrics = F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows")
    table = materialize(table.observe(observation, *size_metrics))
    limit = _broadcast_limit(rows.sparkSession)
    if (observation.get["bytes"] or 0) <= limit:
        return _null_safe_join(rows, F.broadcast(table), keys, how)

    def shuffle_join(df: DataFrame) -> DataFrame:
        if row_id in keys:
            return _null_safe_join(df, table, keys, how)
        return _salted_join(df, table, keys, row_id, how)

    n_keys = observation.get["rows"]
    # Equal values of different types hash differently.
    key_types_match = all(
        rows.schema[key].dataType == table.schema[key].dataType for key in keys
    )
    if not (
        few_match and key_types_match and n_keys * _FEWEST_BITS_PER_KEY <= 8 * limit
    ):
        return shuffle_join(rows)
    candidate_df, unmatched_df = _split_by_bloom_filter(
        rows, table, keys, min(n_keys * _MOST_BITS_PER_KEY, 8 * limit)
    )
    if how in ("inner", "left_semi"):
        return shuffle_join(candidate_df)
    return shuffle_join(candidate_df).union(
        _null_safe_join(unmatched_df, table.limit(0), keys, how)
    )


def fits_broadcast(table: DataFrame) -> Column:
    """Return an aggregate that checks whether ``table`` fits the `lookup_join` broadcast limit."""
    row_bytes = (
        total([_estimate_field_bytes(field) for field in table.schema])
        + _BYTES_PER_ENTRY
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0)) <= _broadcast_limit(
        table.sparkSession
    )


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], n_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``table``."""
    bucket_col, bitmap_col = (
        unique_column_name(rows.columns, name) for name in ("_bitmap_no", "_bitmap")
    )
    key_hash = F.xxhash64(*map(column, keys))
    *bit_hashes, bucket_hash = (
        F.shiftrightunsigned(key_hash, _BITMAP_WIDTH * n)
        for n in range(_BLOOM_HASH_COUNT + 1)
    )
    bit_positions = [bits.bitwiseAND((1 << _BITMAP_WIDTH) - 1) for bits in bit_hashes]
    bucket = bucket_hash % max(n_bits >> _BITMAP_WIDTH, 1)
    bitmaps = (
        table.select(
            bucket.alias(bucket_col), F.explode(F.array(*bit_positions)).alias("place")
        )
        # Repartition first, or every task would shuffle its own copy of the whole filter.
        .repartition(bucket_col)
        .groupBy(bucket_col)
        .agg(F.bitmap_construct_agg("place").alias(bitmap_col))
    )

    def is_bit_set(position: Column) -> Column:
        byte = F.substring(bitmap_col, F.shiftright(position, 3).cast("int") + 1, 1)
        return (
            F.getbit(
                F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
            )
            == 1
        )

    might_match = reduce(and_, map(is_bit_set, bit_positions)).eqNullSafe(True)
    joined = rows.withColumn(bucket_col, bucket).join(
        F.broadcast(materialize(bitmaps)), bucket_col, "left"
    )
    return joined.filter(might_match).drop(bucket_col, bitmap_col), joined.filter(
        ~might_match
    ).drop(bucket_col, bitmap_col)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join with salting on sampled hot keys. Sampling affects partitioning, never the result."""
    existing_cols = [*rows.columns, *table.columns]
    salt_col = unique_column_name(existing_cols, "_salt")
    n_salts_col = unique_column_name(existing_cols, "_n_salts")
    sample = rows.select(*map(column, keys)).sample(_SAMPLE_FRACTION, seed=0)
    counts = materialize(
        sample.groupBy(*map(column, keys)).agg(F.count("*").alias(n_salts_col))
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = (counts.agg(F.sum(n_salts_col)).first()[0] or 0) // (
        n_partitions * _SALTS_PER_PARTITION
    )
    hot_keys = F.broadcast(
        counts.filter(F.col(n_salts_col) > rows_per_salt + 1)
        .orderBy(F.desc(n_salts_col), *map(column, keys))
        .limit(_MAX_HOT_KEYS)
        .withColumn(n_salts_col, F.ceil(F.col(n_salts_col) / (rows_per_salt + 1)))
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted_rows = _null_safe_join(rows, hot_keys, keys).withColumn(
        salt_col, F.pmod(F.xxhash64(column(row_id)), n_salts)
    )
    replicated_table = _null_safe_join(table, hot_keys, keys).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _null_safe_join(
        salted_rows.drop(n_salts_col),
        replicated_table.drop(n_salts_col),
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    existing_cols = [*rows.columns, *table.columns]
    aliases = {
        key: unique_column_name(existing_cols, f"_key{index}")
        for index, key in enumerate(keys)
    }
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = value.cast("string")
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(8)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 8


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, or -1 if the session disables auto-broadcast joins."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return -1 if is_disabled else _BROADCAST_BYTES
