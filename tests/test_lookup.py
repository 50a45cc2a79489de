"""Tests for lookup joins where the table is too large to broadcast but its Bloom filter is not."""

import pytest
from pyspark.sql import functions as F

from quayside.operators import lookup
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize
from quayside.sources.buckets import VersionedBucket
from tests.support import assert_rows, create_df, get_shuffle_write_bytes


@pytest.fixture(autouse=True)
def small_broadcasts(monkeypatch):
    monkeypatch.setattr(lookup, "_BROADCAST_BYTES", 8192)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bloom_filtered_lookup_matches_regular_join(spark, how):
    input_rows = list(enumerate([None, None, 0, *range(-3000, 3000)]))
    values_by_key = {None: ["null"], 0: ["a", "b"]} | {
        key: ["c"] for key in range(5, 100_000, 5)
    }
    lookup_rows = [
        (key, value) for key, values in values_by_key.items() for value in values
    ]
    expected = {
        "left": [
            (*row, value)
            for row in input_rows
            for value in values_by_key.get(row[1], [None])
        ],
        "inner": [
            (*row, value)
            for row in input_rows
            for value in values_by_key.get(row[1], [])
        ],
        "left_semi": [row for row in input_rows if row[1] in values_by_key],
        "left_anti": [row for row in input_rows if row[1] not in values_by_key],
    }
    input_df = create_df(spark, "_bitmap int, key int", *input_rows)
    lookup_df = create_df(spark, "key int, value string", *lookup_rows)
    assert_rows(
        lookup_join(input_df, lookup_df, ["key"], "_bitmap", how, few_match=True),
        expected[how],
    )


def test_join_keys_of_different_types_match(spark):
    input_df = spark.range(900, 1100).select(F.col("id").cast("int"))
    assert (
        lookup_join(
            input_df, spark.range(1000), ["id"], "id", "inner", few_match=True
        ).count()
        == 100
    )


def test_unmatched_rows_are_not_shuffled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    payload = F.concat(
        *(F.sha2(F.concat_ws(" ", "id", F.lit(i)), 512) for i in range(4))
    )
    input_df = materialize(spark.range(30_000).withColumn("text", payload))
    lookup_df = spark.range(0, 30_000, 30)

    def measure_shuffle_bytes(few_match):
        bytes_before = get_shuffle_write_bytes(spark)
        unmatched_df = lookup_join(
            input_df, lookup_df, ["id"], "id", "left_anti", few_match
        )
        unmatched_df.write.format("noop").mode("overwrite").save()
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(few_match=True) < 0.1 * measure_shuffle_bytes(
        few_match=False
    )


def test_bucket_with_many_overwritten_keys_returns_current_objects(spark):
    initial_versions = [(f"k{i}", i, b"first") for i in range(2000)]
    later_versions = [
        (f"k{i}", 2000 + i, b"later" if i % 2 else None) for i in range(400)
    ]
    history_df = create_df(
        spark,
        "object_key string, version_id bigint, content binary",
        *initial_versions,
        *later_versions,
    )
    bucket = VersionedBucket(
        history_df.withColumn("last_modified", F.timestamp_seconds("version_id"))
    )
    current_df = bucket.objects("k").select("object_key", "version_id", "content")
    assert_rows(current_df, later_versions[1::2] + initial_versions[400:])
