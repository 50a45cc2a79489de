"""Key-based merge and upsert operations on a stored table.

The keys that already exist in the table are found first, by scanning only the key columns, and
materialized. Only files containing a matched key are rewritten. Large merges are range-partitioned
by key, so that changes to adjacent keys, such as the most recent ones, touch few files.

The set of matched keys is usually small enough to broadcast. Unmatched rows in the affected files
are then copied without a shuffle, which preserves their clustering. Otherwise the join shuffles
those rows, and the merge range-partitions them too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayside.functions.columns import column, literal, quoted
from quayside.operators.groups import latest_per_key, semi_join, anti_join
from quayside.operators.lookup import fits_broadcast
from quayside.runtime import materialize, materialize_with_count
from quayside.sinks.table import Progress, StoredTable

# This many changes fit in about one file, and cannot overload a task even if they share one key.
_FEW_CHANGES = 100_000


class _MatchedFiles(NamedTuple):
    """The files containing matched keys, with their rows split into matched and unmatched."""

    files: list[str]
    matching: DataFrame
    others: DataFrame
    is_broadcast: bool


def merge(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    progress: Progress | None = None,
    rivals: Column | None = None,
    n_changes: int | None = None,
) -> None:
    """Apply ``resolve`` to the changes plus the existing rows for their keys and write the result.

    ``rivals`` filters the existing rows passed to ``resolve``; other rows with a changed key are
    simply replaced. ``changes_df`` is read twice, so materialize it if it is expensive to compute.
    Pass ``n_changes`` if it is known, since small merges need two fewer shuffles.
    """
    is_small_merge = n_changes is not None and n_changes <= _FEW_CHANGES
    candidates_df = changes_df
    if matched := _find_matching_files(
        table, changes_df.select(*map(quoted, keys)), is_small_merge
    ):
        existing_df = (
            matched.matching if rivals is None else matched.matching.filter(rivals)
        )
        candidates_df = changes_df.unionByName(existing_df)
    _rewrite_matched_files(
        table,
        matched,
        resolve(candidates_df),
        progress,
        cluster_by=keys,
        few=is_small_merge,
    )


def upsert(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_deleted: Column | None = None,
    rivals: Column | None = None,
    n_changes: int | None = None,
) -> None:
    """Keep the latest row per key by ``order_by``, or delete the key if that row ``is_deleted``.

    Deletes leave no tombstone, so with ``is_deleted``, batches must be applied oldest first.
    ``rivals`` narrows the scan and must be true for every existing row that could outrank a change.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(df, keys, order_by)
        return (
            latest_df
            if is_deleted is None
            else latest_df.filter(~is_deleted.eqNullSafe(True))
        )

    merge(
        table, changes_df, keys, get_latest_records, rivals=rivals, n_changes=n_changes
    )


def replace_keys(table: StoredTable, keys: DataFrame, df: DataFrame) -> None:
    """Replace all existing rows that match a row of ``keys`` with ``df``."""
    _rewrite_matched_files(table, _find_matching_files(table, keys), df, None)


def filter_new_keys(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``.

    Only existing keys within the min/max range of the incoming keys are compared. The range filter
    is pushed down to the scan, so a small increment is not joined against the whole table.
    """
    incoming_keys, existing_keys = (
        df.select(*map(quoted, keys)) for df in (incoming_df, existing_df)
    )
    key_ranges = incoming_keys.agg(
        *(F.array(F.min(column(key)), F.max(column(key))) for key in keys)
    ).first()
    for key, key_range in zip(keys, key_ranges):
        low, high = (
            literal(bound, incoming_df.schema[key].dataType) for bound in key_range
        )
        existing_keys = existing_keys.filter(
            column(key).between(low, high) | column(key).isNull()
        )
    matched_keys, n_matched = materialize_with_count(
        semi_join(existing_keys, incoming_keys.distinct())
    )
    return anti_join(incoming_df, matched_keys) if n_matched else incoming_df


def _find_matching_files(
    table: StoredTable, keys: DataFrame, few: bool = False
) -> _MatchedFiles | None:
    if not table.exists:
        return None
    lookup_keys = keys if few else keys.distinct()
    matched_df = semi_join(
        table.read_with_files().filter(table.partitions_like(keys)), lookup_keys
    )
    # Only file names are collected, and Spark already keeps those in memory for every scanned file.
    observation = Observation()
    key_files_df = matched_df.select(*map(quoted, keys.columns), "_file").distinct()
    metrics = F.collect_set("_file").alias("files"), fits_broadcast(keys).alias("fits")
    matched_keys = materialize(
        key_files_df.observe(observation, *metrics).drop("_file")
    )
    if not (files := observation.get["files"]):
        return None
    if is_broadcast := observation.get["fits"]:
        matched_keys = F.broadcast(matched_keys)
    df = table.read(files)
    return _MatchedFiles(
        files, semi_join(df, matched_keys), anti_join(df, matched_keys), is_broadcast
    )


def _rewrite_matched_files(
    table: StoredTable,
    matched: _MatchedFiles | None,
    output_df: DataFrame,
    progress: Progress | None,
    cluster_by: Sequence[str] = (),
    few: bool = False,
) -> None:
    def union_unmatched(df: DataFrame) -> DataFrame:
        return df.unionByName(matched.others) if matched else df

    def range_partition(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*map(column, cluster_by)) if cluster_by else df

    if table.partition_by:
        output_df = union_unmatched(output_df).hint("rebalance", *table.partition_by)
    elif matched and matched.is_broadcast:
        output_df = union_unmatched(output_df if few else range_partition(output_df))
    else:
        output_df = range_partition(union_unmatched(output_df))
    table.rewrite(matched.files if matched else [], output_df, progress)
