"""Mirror a bucket prefix from a stream of object writes and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.operators.groups import latest_per_key, semi_join
from quayside.runtime import materialize
from quayside.sinks.mirror import ObjectMirror
from quayside.sources.buckets import VERSION_ORDER, VersionedBucket
from quayside.streaming.inbox import build_foreach_batch_writer

CHANGE_SCHEMA = (
    "version_id bigint, object_key string, last_modified timestamp_ntz, content binary"
)


def mirror_changes(
    changes: DataFrame, prefix: str, path: str, checkpoint: str
) -> DataStreamWriter:
    """Apply the latest change per object key if it is newer than the mirrored version.

    The mirror keeps tombstones, so a late-arriving older write cannot restore a deleted object.
    Changes are selected using only the key and version columns; full rows are deduplicated only
    for changes that appear more than once in a batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        mirror = ObjectMirror(batch_df.sparkSession, path)
        version = F.struct(*VERSION_ORDER)
        change_key = ["object_key", *VERSION_ORDER]
        latest_df = latest_per_key(
            batch_df.groupBy(*change_key).count(), ["object_key"], VERSION_ORDER
        )
        existing_df = (
            mirror.state()
            .join(batch_df.select("object_key").distinct(), "object_key", "left_semi")
            .select("object_key", version.alias("known"))
        )
        is_newer = F.col("known").isNull() | (version > F.col("known"))
        pending_df = materialize(
            latest_df.join(existing_df, "object_key", "left").filter(is_newer)
        )
        unique_df, duplicates_df = (
            semi_join(batch_df, pending_df.filter(count_filter).select(*change_key))
            for count_filter in ("count = 1", "count > 1")
        )
        mirror.apply(
            unique_df.union(duplicates_df.dropDuplicates(change_key)), keys=pending_df
        )

    return build_foreach_batch_writer(
        VersionedBucket(changes).changes(prefix), process_batch, checkpoint
    )
