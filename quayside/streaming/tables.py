"""Streaming writers for stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.operators.groups import AggregateSpec, latest_per_key
from quayside.runtime import materialize
from quayside.sinks.merge import merge, filter_new_keys
from quayside.sinks.table import StoredTable
from quayside.storage import paths
from quayside.streaming.inbox import build_foreach_batch_writer


def append_once(
    stream: DataFrame,
    path: str,
    keys: Sequence[str],
    checkpoint: str,
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Append one row per key, dropping duplicates no matter how late they arrive.

    Deduplicates against the target table, because streaming state would either grow without bound
    or evict keys at the watermark and miss late duplicates. ``partition_by`` columns must be
    determined by the key, such as its date; each batch then reads only the affected partitions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, path, partition_by)
        if table.exists:
            batch_df = filter_new_keys(
                batch_df, table.read().filter(table.partitions_like(batch_df)), keys
            )
        deduplicated_df = latest_per_key(batch_df, keys, order=keys)
        table.append(
            deduplicated_df.hint("rebalance", *partition_by)
            if partition_by
            else deduplicated_df
        )

    return build_foreach_batch_writer(stream, process_batch, checkpoint)


def keep_totals(
    stream: DataFrame,
    path: str,
    keys: Sequence[str],
    totals: Mapping[str, AggregateSpec],
    checkpoint: str,
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Incrementally maintain a table of ``totals`` per key, including all late-arriving rows.

    Each batch's partial aggregates are merged into the table, which is the only state: without a
    watermark, a streaming aggregation could never evict a group. The batch ID is committed with
    the merge, so replaying a batch is idempotent. If ``partition_by`` is a subset of the keys,
    each batch reads and rewrites only the affected partitions.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(F.col(name)).alias(name) for name, (agg_func, _) in totals.items()
        ]
        return df.groupBy(*keys).agg(*agg_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        table = StoredTable(spark, path, partition_by)
        # A new checkpoint resets batch IDs and gets a new query ID, so track progress per query.
        query_id = paths.read_json(spark, f"{checkpoint}/metadata")["id"]
        if batch_id > table.progress.get(query_id, -1):
            merge(
                table,
                materialize(aggregate_by_key(batch_df)),
                keys,
                aggregate_by_key,
                progress={query_id: batch_id},
            )

    values_df = stream.select(
        *keys, *(value.alias(name) for name, (_, value) in totals.items())
    )
    return build_foreach_batch_writer(values_df, process_batch, checkpoint)
