import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.operators.expand import expand_rows
from tests.support import assert_rows

N_ROWS, ROW_BYTES = 2000, 10_000


@pytest.mark.parametrize(
    ("kind", "make"),
    [
        ("binary", lambda i: b"x" * (ROW_BYTES + i)),
        ("string", lambda i: "x" * (ROW_BYTES + i)),
        ("array<string>", lambda i: ["x" * (ROW_BYTES + i)]),
        (
            "map<string, struct<n: int>>",
            lambda i: {str(key): (i,) for key in range(100)},
        ),
    ],
)
def test_expand_rows_keeps_worker_memory_bounded(spark, kind, make):
    def expand(n_rows):
        tracemalloc.start()
        try:
            for i in range(n_rows):
                yield i, make(i), tracemalloc.get_traced_memory()[0]
        finally:
            tracemalloc.stop()

    df = spark.range(N_ROWS, N_ROWS + 1, numPartitions=1)
    rows = expand_rows(
        df, ["id"], expand, f"no int, value {kind}, held bigint"
    ).collect()
    assert [(row.no, row.value) for row in rows] == [
        (i, make(i)) for i in range(N_ROWS)
    ]
    # Skip the first half, which includes memory allocated by a new worker's imports.
    allocated_bytes = [row.held for row in rows[N_ROWS // 2 :]]
    assert max(allocated_bytes) - min(allocated_bytes) < 4 << 20


def test_passthrough_columns_count_towards_batch_size(spark):
    def expand(n_rows):
        baseline_bytes = pa.total_allocated_bytes()
        return ((i, pa.total_allocated_bytes() - baseline_bytes) for i in range(n_rows))

    df = spark.range(12_000, 12_001, numPartitions=1).withColumn(
        "wide", F.lit("x" * 2000)
    )
    expanded_df = expand_rows(df, ["id"], expand, "no int, held bigint")
    assert_rows(
        expanded_df.select("no", F.length("wide")), [(i, 2000) for i in range(12_000)]
    )
    assert expanded_df.agg(F.max("held")).first()[0] < 4 << 20
