"""Object store sources. All objects are included, even empty, hidden or unusually named ones."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.groups import latest_per_key
from quayside.operators.lookup import lookup_join
from quayside.runtime import parallelism
from quayside.storage.blobs import list_files, read_files

VERSION_ORDER = ["last_modified", "version_id"]


class Bucket(Protocol):
    """An object store whose objects have ``object_key``, ``last_modified`` and ``version_id``."""

    def listing(self, prefix: str, suffix: str = "") -> DataFrame:
        """List the current objects matching the key prefix and suffix, with their ``n_bytes``."""

    def objects(
        self, prefix: str, suffix: str = "", **derived_columns: Column
    ) -> DataFrame:
        """Return the matching objects with ``content``, or ``derived_columns`` in its place."""

    def download(self, listing_df: DataFrame) -> DataFrame:
        """Download the ``content`` of the objects in ``listing_df``."""


@dataclass(frozen=True)
class FolderBucket:
    """A bucket backed by the files under a directory or URI, such as ``s3a://name``."""

    spark: SparkSession
    root: str

    def listing(self, prefix: str, suffix: str = "") -> DataFrame:
        files = list_files(self.spark, self.root, prefix).filter(
            F.col("path").endswith(suffix)
        )
        return files.select(
            F.col("path").alias("object_key"),
            "last_modified",
            F.xxhash64("path", "last_modified", "n_bytes").alias("version_id"),
            "n_bytes",
        )

    def objects(
        self, prefix: str, suffix: str = "", **derived_columns: Column
    ) -> DataFrame:
        objects = self.download(self.listing(prefix, suffix))
        return (
            objects.withColumns(derived_columns).drop("content")
            if derived_columns
            else objects
        )

    def download(self, listing_df: DataFrame) -> DataFrame:
        paths_df = listing_df.select(
            "object_key", *VERSION_ORDER, F.col("object_key").alias("path")
        )
        return read_files(paths_df.repartition(parallelism(self.spark)), self.root)


@dataclass(frozen=True)
class VersionedBucket:
    """A bucket backed by a change log, ``history``: a row per write or delete (null ``content``)."""

    history: DataFrame

    def before(self, cutoff: date | datetime) -> VersionedBucket:
        """Return a snapshot of the bucket just before ``cutoff``."""
        return VersionedBucket(
            self.history.filter(F.col("last_modified") < timestamp_ntz_literal(cutoff))
        )

    def changes(self, prefix: str, suffix: str = "") -> DataFrame:
        """Return all writes and deletes of matching keys, except folder markers ending in ``/``."""
        key = F.col("object_key")
        key_filter = key.startswith(prefix) & key.endswith(suffix) & ~key.endswith("/")
        return self.history.filter(key_filter).select(key, *VERSION_ORDER, "content")

    def listing(self, prefix: str, suffix: str = "") -> DataFrame:
        return self.objects(prefix, suffix, n_bytes=F.length("content").cast("bigint"))

    def objects(
        self, prefix: str, suffix: str = "", **derived_columns: Column
    ) -> DataFrame:
        """Return current objects without shuffling ``content``. Derived columns are computed first."""
        if not derived_columns:
            flagged = _flag_latest(self.changes(prefix, suffix), is_current=F.lit(True))
            return flagged.filter("is_current").drop("is_current")
        changes = self.changes(prefix, suffix).withColumn(
            "_exists", F.col("content").isNotNull()
        )
        changes = changes.withColumns(derived_columns).drop("content")
        latest_changes = latest_per_key(changes, ["object_key"], VERSION_ORDER)
        return latest_changes.filter("_exists").drop("_exists")

    def download(self, listing_df: DataFrame) -> DataFrame:
        return self.changes("").join(
            listing_df, ["object_key", "version_id"], "left_semi"
        )

    def first_writes(self, prefix: str, suffix: str = "") -> DataFrame:
        """Return the earliest write time of each key as ``first_written``."""
        writes = self.changes(prefix, suffix).dropna(subset="content")
        return writes.groupBy("object_key").agg(
            F.min("last_modified").alias("first_written")
        )

    def then_and_now(
        self, cutoff: date | datetime, prefix: str, suffix: str = ""
    ) -> DataFrame:
        """Return the objects current just before ``cutoff`` (``in_old``) or now (``in_new``).

        An object unchanged since ``cutoff`` appears once, with both flags set.
        """
        is_before_cutoff = F.col("last_modified") < timestamp_ntz_literal(cutoff)
        flagged = _flag_latest(
            self.changes(prefix, suffix), in_old=is_before_cutoff, in_new=F.lit(True)
        )
        return flagged.filter("in_old OR in_new")


def _flag_latest(changes: DataFrame, **conditions: Column) -> DataFrame:
    """Return the writes with one flag per condition, set on the key's latest matching change.

    Keys with multiple changes are found from the metadata columns and looked up during the scan.
    If there are too many to broadcast, a Bloom filter avoids shuffling most other content.
    """
    version = F.struct(*VERSION_ORDER)
    latest_versions = [
        F.max(F.when(cond, version)).alias(name) for name, cond in conditions.items()
    ]
    key_stats = changes.groupBy("object_key").agg(
        F.count("*").alias("_n_changes"), *latest_versions
    )
    writes = changes.dropna(subset="content")
    is_only_version = F.col("_n_changes").isNull()
    flags = {
        name: cond & (is_only_version | (version == F.col(name)))
        for name, cond in conditions.items()
    }
    multi_version_keys = key_stats.filter("_n_changes > 1")
    flagged = lookup_join(
        writes, multi_version_keys, ["object_key"], "version_id", few_match=True
    )
    return flagged.withColumns(flags).drop("_n_changes")
