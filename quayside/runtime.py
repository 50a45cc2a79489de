"""Job runtime helpers: scratch storage, materialization and parallelism."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.storage import paths

Item = TypeVar("Item")
Result = TypeVar("Result")

# For rows that contain whole files. By default Parquet buffers at least 100 rows before checking
# their size, and writes row groups too large for a reader to decode into a single batch.
_WHOLE_FILE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.block.size": 16 << 20,
}

_intermediate_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_steps", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = _local_scratch_root()
    return f"{scratch_root.rstrip('/')}/quayside/{label}-{uuid.uuid4().hex[:16]}"


@cache
def _local_scratch_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="quayside-")


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Return ``rows.write``, with Parquet options tuned for binary columns if there are any."""
    has_binary = any("binary" in dtype for _, dtype in rows.dtypes)
    return rows.write.options(**_WHOLE_FILE_OPTIONS) if has_binary else rows.write


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Count rows as they are written. Call the returned function after the write."""
    observation = Observation()
    return (
        rows.observe(observation, F.count("*").alias("n")),
        lambda: observation.get["n"],
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    observed_df, get_count = observe_row_count(rows)
    return materialize(observed_df), get_count()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating their lineage.

    Unlike a cache, the result survives executor loss and is never recomputed.
    """
    return _store(rows, _new_intermediate_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete its materialized intermediate results."""
    folder = _new_intermediate_folder(spark)
    with temporary_steps(spark):
        return _store(steps(), folder)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `materialize` created inside the block."""
    created_folders: list[str] = []
    token = _intermediate_folders.set(created_folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = paths.get_hadoop_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def _new_intermediate_folder(spark: SparkSession) -> str:
    folder = scratch_folder(spark, "step")
    if (created_folders := _intermediate_folders.get()) is not None:
        created_folders.append(folder)
    return folder


def _store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    create_writer(rows).parquet(folder, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(paths.escape_glob(folder))


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage ``rows`` in shared storage while several outputs are written from them."""
    with temporary_steps(rows.sparkSession):
        yield _store(rows, _new_intermediate_folder(rows.sparkSession), partition_by)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work Spark cannot estimate, such as reading files by name."""
    return spark.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, for rows that are expensive to parse.

    An input with enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    n_cores = parallelism(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Submit one Spark job per item concurrently and return the results in order.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Build a small DataFrame, such as a run report, without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
