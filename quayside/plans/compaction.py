"""Compact the small files produced by frequent appends."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from quayside.sinks.table import StoredTable

# Spark's partition name for null or empty values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DIRECTORY_EXPR = "left(_file, length(_file) - length(substring_index(_file, '/', -1)))"


class _PartitionStats(NamedTuple):
    """File count and size for one partition value in one directory of a table folder."""

    folder: str
    directory: str
    value: str
    n_files: float
    n_bytes: float


def compact(
    table: StoredTable,
    folder: str,
    partition_expr: Column,
    target_bytes: int = 256 << 20,
) -> int:
    """Compact the table into ``<folder>=<value>`` partitions with files of about ``target_bytes``.

    Returns the number of files replaced. Correctly partitioned folders are skipped, unless their
    files average under half the target size and can be merged with others. Each output file is
    written by one task, and rows are shuffled only if a directory contains multiple values of
    ``partition_expr``. Readers switch to the compacted files atomically. Call the table's
    ``expire`` afterwards to delete the replaced files.
    """
    partition_str = F.coalesce(
        F.nullif(partition_expr.cast("string"), F.lit("")), F.lit(_NULL_PARTITION)
    )
    stats_by_value = defaultdict(list)
    n_values_by_dir = Counter()
    for stats in _collect_partition_stats(table, partition_str):
        stats_by_value[stats.value].append(stats)
        n_values_by_dir[stats.directory] += 1

    folders_to_replace = set()
    for value, partition_stats in stats_by_value.items():
        misplaced = [
            s
            for s in partition_stats
            if not unquote(s.folder).endswith(f"/{folder}={value}")
        ]
        undersized = [
            s for s in partition_stats if s.n_bytes < s.n_files * target_bytes / 2
        ]
        if misplaced or _target_file_count(undersized, target_bytes) < sum(
            s.n_files for s in undersized
        ):
            folders_to_replace.update(stats.folder for stats in misplaced + undersized)

    partitions, n_replaced = {}, 0.0
    for value, partition_stats in stats_by_value.items():
        if to_rewrite := [
            stats for stats in partition_stats if stats.folder in folders_to_replace
        ]:
            directories = [stats.directory for stats in to_rewrite]
            df = table.read_with_files().filter(
                F.expr(_DIRECTORY_EXPR).isin(directories)
            )
            df = df.filter(partition_str == value).drop("_file", "_file_bytes")
            needs_shuffle = any(
                n_values_by_dir[directory] > 1 for directory in directories
            )
            repartition_fn = df.repartition if needs_shuffle else df.coalesce
            partitions[value] = repartition_fn(
                _target_file_count(to_rewrite, target_bytes)
            )
            n_replaced += sum(stats.n_files for stats in to_rewrite)
    if partitions:
        table.repack(folders_to_replace, partitions, folder)
    return round(n_replaced)


def _target_file_count(
    partition_stats: list[_PartitionStats], target_bytes: int
) -> int:
    return math.ceil(sum(stats.n_bytes for stats in partition_stats) / target_bytes)


def _collect_partition_stats(
    table: StoredTable, partition_str: Column
) -> list[_PartitionStats]:
    """Collect file counts and sizes per directory and partition value.

    Files with multiple values are prorated by row count. Aggregation runs in Spark, so no per-file
    rows are collected to the driver.
    """
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("_file"))
    totals = (
        table.read_with_files()
        .groupBy("_file", "_file_bytes", partition_str.alias("value"))
        .count()
        .withColumn("part", row_fraction)
        .groupBy(F.expr(_DIRECTORY_EXPR), "value")
        .agg(F.sum("part"), F.sum(F.col("part") * F.col("_file_bytes")))
    )
    return [_PartitionStats(table.folder_of(row[0]), *row) for row in totals.collect()]
