"""Tests for operators that split large groups, using random inputs that span block boundaries."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quayside.operators import groups
from quayside.operators.components import connected_components, resolve_identities
from quayside.operators.hierarchy import rollup_hierarchy
from tests import brute_force
from tests.support import assert_rows, create_df, get_query_plan


def test_latest_per_key_keeps_entire_row_and_uses_partial_aggregation(spark, capsys):
    df = create_df(
        spark,
        "`a.b` string, key int, at int",
        ("x", 1, 1),
        (None, 1, 2),
        ("y", None, 0),
    )
    latest_df = groups.latest_per_key(df, ["key"], ["at"])
    assert "partial_max_by" in get_query_plan(latest_df, capsys)
    assert_rows(latest_df, [(None, 1, 2), ("y", None, 0)])


def test_semi_and_anti_joins_are_null_safe(spark):
    df = create_df(spark, "key int", (1,), (2,), (None,))
    keys_df = df.filter("key IS DISTINCT FROM 2")
    assert_rows(groups.semi_join(df, keys_df), [(1,), (None,)])
    assert_rows(groups.anti_join(df, keys_df), [(2,)])


def test_group_totals_with_skewed_key(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 1, -1, id) AS key")
    totals_df = groups.with_group_totals(
        df, ["key"], "id", n=(F.sum, F.lit(1)), low=(F.min, df.id)
    )
    assert_rows(
        totals_df,
        [(i, -1, 10_000, 1) if i % 3 == 1 else (i, i, 1, i) for i in range(30_000)],
    )


def test_row_numbers_are_contiguous_across_blocks(spark):
    values = {
        key: sorted(random.Random(key).sample(range(-20_000, 20_000), 300))
        for key in (1, 2)
    }
    expected = [
        (key, v, i, 300) for key in values for i, v in enumerate(values[key], start=1)
    ]
    df = create_df(spark, "key int, value bigint", *(row[:2] for row in expected))
    assert_rows(groups.with_row_numbers(df, ["key"], "value"), expected)


def test_consecutive_runs_are_merged_across_blocks(spark):
    rng, rows, expected = random.Random(7), [], []
    for key, gap_probability in [("whole", 0), ("few gaps", 0.0003), (None, 0.3)]:
        positions = [
            p for p in range(-5_000, 13_000) if rng.random() >= gap_probability
        ]
        rows += [(key, position) for position in positions]
        expected += [
            (key, *run[:2])
            for run in brute_force.find_consecutive_runs(dict.fromkeys(positions))
        ]
    runs_df = groups.collapse_consecutive_runs(
        create_df(spark, "key string, at bigint", *rows), ["key"], "at"
    )
    assert_rows(runs_df.select("key", "first.at", "last.at"), expected)


def test_explode_range_bounds_are_inclusive(spark):
    ranges = [(1, 5, 5), (2, 9, 8), (3, -3, 9_000), (4, None, 1)]
    exploded_df = groups.explode_range(
        create_df(spark, "key int, a bigint, b bigint", *ranges), "a", "b", "n"
    )
    assert_rows(exploded_df, [(1, 5), *((3, n) for n in range(-3, 9_001))])


def test_connected_components_converges_on_long_chains_over_many_iterations(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    nodes = random.Random(3).sample(range(6_000), 6_000)
    chains = [nodes[:5_000], nodes[5_000:5_998], nodes[5_998:]]
    edges = sorted(edge for chain in chains for edge in pairwise(chain))
    components = defaultdict(set)
    for node, label in connected_components(
        create_df(spark, "a bigint, b bigint", *edges)
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len, reverse=True) == list(map(set, chains))


def test_resolve_identities_does_not_match_across_identifier_types(spark):
    df = create_df(
        spark,
        "id bigint, a string, b string",
        (1, "x", None),
        (2, None, "x"),
        (3, None, None),
    )
    resolved_df = resolve_identities(df, "id", {"a": F.col("a"), "b": F.col("b")})
    assert_rows(resolved_df, [(1, 1, 1), (2, 2, 1), (3, 3, 1)])


@pytest.mark.parametrize(
    "parents",
    [
        {node: node - 1 for node in range(33)},
        {
            **{node: (node + 1) % 16 for node in range(16)},
            20: 21,
            21: 20,
            22: None,
            23: 22,
        },
        {node: random.Random(node).choice([None, *range(130)]) for node in range(120)},
    ],
    ids=["chain", "cycles", "random"],
)
def test_hierarchy_rollup_matches_brute_force_traversal(spark, parents):
    root_and_depth, totals = {}, defaultdict(int)
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        root_and_depth[node] = (
            (None, None) if parent in path else (path[-1], len(path) - 1)
        )
        for ancestor in path:
            totals[ancestor] += node + 1
    nodes_df = create_df(
        spark,
        "id int, boss int, weight bigint",
        *((n, p, n + 1) for n, p in parents.items()),
    )
    rollup_df = rollup_hierarchy(nodes_df, "id", "boss", ["weight"])
    assert_rows(
        rollup_df, [(node, *root_and_depth[node], totals[node]) for node in parents]
    )
