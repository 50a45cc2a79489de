"""Test that partitions stay balanced with a third of all rows on one key and auto-broadcast off."""

import pytest
from pyspark.sql import functions as F

from quayside.datasets import music_store
from quayside.operators import components, groups, hierarchy
from quayside.operators.baselines import add_robust_z_scores
from quayside.operators.components import resolve_identities
from quayside.operators.lookup import lookup_join
from quayside.operators.reshape import attach_headers
from tests.support import assert_rows, create_df

N_ROWS = 600_000


@pytest.fixture
def rows(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, forcing evaluation of every column."""
    with_partition_id_df = df.withColumn("task", F.spark_partition_id())
    partition_stats = (
        with_partition_id_df.groupBy("task")
        .agg(F.count("*"), *map(F.max, df.columns))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_naive_window_produces_skewed_partition(rows):
    assert (
        get_max_partition_fraction(
            rows.selectExpr("*", "count(*) OVER (PARTITION BY key) AS n")
        )
        > 0.33
    )


def test_group_totals_avoid_skew(rows):
    assert (
        get_max_partition_fraction(
            groups.with_group_totals(rows, ["key"], "id", n=(F.sum, F.lit(1)))
        )
        < 0.15
    )


def test_row_numbering_avoids_skew(rows):
    assert (
        get_max_partition_fraction(groups.with_row_numbers(rows, ["key"], "id")) < 0.15
    )


def test_explode_range_distributes_single_large_range(rows):
    bounds_df = rows.agg(F.min("id").alias("first"), F.max("id").alias("last"))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    assert (
        get_max_partition_fraction(
            groups.explode_range(bounds_df, "first", "last", "n")
        )
        < 0.1 + 1.5 / parallelism
    )


def test_aqe_splits_skewed_lookup_join(spark, rows, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    records_df = rows.withColumn("text", F.md5(F.col("id").cast("string")))
    headers_df = spark.range(-1, N_ROWS).selectExpr("id AS key", "-id AS title")
    assert (
        get_max_partition_fraction(attach_headers(records_df, headers_df, ["key"]))
        < 0.15
    )


def test_resolve_identities_groups_hot_key_without_pairwise_join(rows):
    resolved_df = resolve_identities(
        rows.filter("id < 90000"), "id", {"key": F.col("key")}
    )
    assert resolved_df.filter("group_id = 0 AND group_size = 30000").count() == 30_000


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            "left",
            [(n, None, "x") for n in range(5000)]
            + [(0, 1, "a"), (0, 1, "b"), (1, 2, None)],
        ),
        ("left_anti", [(1, 2)]),
    ],
)
def test_salted_lookup_matches_regular_join(spark, rows, how, expected):
    input_df = create_df(
        spark, "_salt int, key int", *((n, None) for n in range(5000)), (0, 1), (1, 2)
    )
    lookup_df = create_df(
        spark, "key int, value string", (None, "x"), (1, "a"), (1, "b"), (3, "c")
    )
    assert_rows(lookup_join(input_df, lookup_df, ["key"], "_salt", how), expected)


def test_pointer_jumping_avoids_skew_on_shared_root(rows):
    pointers_df = rows.filter("id < 90000").selectExpr(
        "id AS node",
        "greatest(key, 0) AS target",
        "1L AS steps",
        "true AS ended",
        "id AS least",
    )
    joined_df = lookup_join(
        pointers_df, pointers_df.selectExpr("node AS target"), ["target"], "node"
    )
    jumped_df = hierarchy._jump_pointers(pointers_df.withColumn("n", F.lit(1)), ["n"])
    assert (
        max(
            get_max_partition_fraction(joined_df), get_max_partition_fraction(jumped_df)
        )
        < 0.15
    )


def test_component_labeling_avoids_skew_on_high_degree_node(rows):
    edges_df = rows.filter("id < 90000").selectExpr("id AS a", "key - 1 AS b")
    assert (
        get_max_partition_fraction(components._choose_labels(edges_df, seed=0)) < 0.15
    )


def test_robust_z_scores_avoid_skew_on_large_group(rows):
    skewed_df = rows.filter("id < 90000").withColumn("key", F.col("key") % 100)
    assert (
        get_max_partition_fraction(
            add_robust_z_scores(skewed_df, "key", {"id": F.lit(1.0)})
        )
        < 0.15
    )


def test_invoice_lines_avoid_skew_on_popular_track(rows, monkeypatch):
    entities = "employee support_rep customer invoice invoice_line".split()
    id_exprs = [f"id AS {name}_id" for name in entities]
    other_columns = (
        "last_name country invoice_date track_name unit_price quantity".split()
    )
    base_df = rows.filter("id < 30000").selectExpr(
        "key", *id_exprs, *(f"1 AS {name}" for name in other_columns)
    )
    tables = dict.fromkeys(
        music_store.PRIMARY_KEYS, base_df.withColumn("track_id", F.col("key"))
    )
    tables["tracks"] = base_df.withColumn("track_id", F.col("invoice_id") - 1)
    monkeypatch.setattr(music_store, "_scan_all", lambda store: tables)
    assert get_max_partition_fraction(music_store.invoice_lines(None)) < 0.15
