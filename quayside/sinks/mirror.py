"""An incrementally updated mirror of a bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import fingerprint
from quayside.runtime import create_local_df
from quayside.sinks.merge import replace_keys
from quayside.sinks.table import StoredTable

_STATE_SCHEMA = (
    "object_key string, version_id bigint, last_modified timestamp_ntz, n_bytes bigint,"
    " digest string"
)


class ObjectMirror:
    """Stores one row per key: the object's content, or a tombstone if it was deleted.

    A change rewrites only the files that contain a replaced or deleted key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def state(self) -> DataFrame:
        """Return each key's metadata without reading content. Tombstones have no size or digest."""
        if not self.table.exists:
            return create_local_df(self.table.spark, [], _STATE_SCHEMA)
        return self.table.read().drop("content", "load_no")

    def objects(self) -> DataFrame:
        """Return the mirrored objects with their ``content``, excluding tombstones."""
        return self.table.read().drop("load_no").dropna(subset="content")

    def apply(self, changes_df: DataFrame, keys: DataFrame | None = None) -> None:
        """Apply one change per ``object_key``; null ``content`` deletes the object.

        If the changes are expensive to compute, pass their ``keys`` too. Superseded files written
        by this run are deleted; older ones are left in the table's ``unused_paths``.
        """
        entries_df = changes_df.select(
            "object_key",
            "version_id",
            "last_modified",
            *fingerprint(),
            "content",
            F.lit(self.table.load_no + 1).alias("load_no"),
        )
        replace_keys(
            self.table,
            (changes_df if keys is None else keys).select("object_key"),
            entries_df,
        )
        self.table.expire()
