"""Copy the objects under a bucket prefix as a full snapshot, a dated load or an incremental sync.

Objects are stored as rows with their bytes unchanged. This handles arbitrary keys safely and
compacts millions of small objects into a few large files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import first_match
from quayside.operators.changes import classify_changes
from quayside.operators.groups import with_group_totals
from quayside.runtime import materialize
from quayside.sinks.exports import parquet_export
from quayside.sinks.mirror import ObjectMirror
from quayside.sources.buckets import VERSION_ORDER, Bucket, FolderBucket
from quayside.storage import paths
from quayside.storage.blobs import write_files

_COPY_SCHEMA = "relative_key string, last_modified timestamp_ntz, content binary"


def full_load_snapshot(bucket: Bucket, prefix: str, root: str) -> DataFrame:
    """Copy every object to ``destination/<name>/snapshot``, overwriting the previous snapshot.

    ``<name>`` is the last folder of the prefix, and ``relative_key`` is the key without the prefix.
    """
    return _copy_objects(bucket, prefix, f"{destination_folder(prefix, root)}/snapshot")


def full_load_dated(
    bucket: Bucket, prefix: str, root: str, ingestion_date: date
) -> DataFrame:
    """Like `full_load_snapshot`, but overwrite only the partition for ``ingestion_date``."""
    return _copy_objects(
        bucket,
        prefix,
        f"{destination_folder(prefix, root)}/ingestion_date={ingestion_date}",
    )


def read_dated_loads(spark: SparkSession, prefix: str, root: str) -> DataFrame:
    """Read all completed dated loads, including the ``ingestion_date`` partition column."""
    base_path = destination_folder(prefix, root)
    partition_paths = (
        f"{base_path}/{name}"
        for name in paths.list_directory(spark, base_path)
        if name.startswith("ingestion_date=")
    )
    completed_paths = [
        paths.escape_glob(path)
        for path in partition_paths
        if paths.exists(spark, f"{path}/_SUCCESS")
    ]
    reader = spark.read.schema(f"{_COPY_SCHEMA}, ingestion_date date").option(
        "basePath", base_path
    )
    return reader.parquet(*completed_paths)


def download_objects(bucket: Bucket, prefix: str, folder: str) -> DataFrame:
    """Copy every object to a plain file under ``folder``, for tools that cannot read a table.

    Returns each ``object_key`` with the ``path`` and ``n_bytes`` written. Both are null if the key
    is not a safe relative path, e.g. it has a ``..`` segment. Other files in the folder are kept.
    """
    relative_key = _relative_key(prefix)
    safe_path = F.when(~relative_key.rlike(r"(\A|/)\.{0,2}(/|\z)"), relative_key).alias(
        "path"
    )
    files_df = bucket.objects(prefix).select("object_key", safe_path, "content")
    return materialize(write_files(files_df, folder, drafts_outside=True))


def download_folder(
    spark: SparkSession, source_path: str, prefix: str, root: str
) -> FolderBucket:
    """Copy the files under a prefix of ``source_path`` to ``destination/<name>/snapshot``.

    Returns that folder as a `FolderBucket`. It never contains partially written files, and a rerun
    completes an interrupted copy.
    """
    snapshot_path = f"{destination_folder(prefix, root)}/snapshot"
    fs, hadoop_path = paths.get_hadoop_fs_and_path(spark, snapshot_path)
    fs.mkdirs(hadoop_path)
    download_objects(FolderBucket(spark, source_path), prefix, snapshot_path)
    return FolderBucket(spark, snapshot_path)


def sync_objects(bucket: Bucket, prefix: str, mirror: ObjectMirror) -> DataFrame:
    """Sync a mirror with the bucket, downloading only the objects written since the last sync.

    Returns each key's ``action`` (``added``, ``replaced``, ``deleted`` or ``unchanged``) and its
    current ``digest`` in the mirror. An object rewritten with identical bytes counts as unchanged.
    """
    previous_state_df = mirror.state().dropna(subset="digest")
    if mirror.table.exists:
        previous_state_df = materialize(previous_state_df)
        mirror.apply(*_changes_since(bucket, prefix, previous_state_df))
    else:
        mirror.apply(bucket.objects(prefix))

    old_digest = F.col("old_digest")
    new_digest = F.col("digest")
    action = first_match(
        [
            ("added", old_digest.isNull()),
            ("deleted", new_digest.isNull()),
            ("replaced", old_digest != new_digest),
        ],
        "unchanged",
    )
    return (
        mirror.state()
        .join(
            previous_state_df.select("object_key", new_digest.alias("old_digest")),
            "object_key",
            "left",
        )
        .filter(old_digest.isNotNull() | new_digest.isNotNull())
        .select("object_key", action.alias("action"), "digest")
    )


def find_duplicate_objects(bucket: Bucket, prefix: str) -> DataFrame:
    """Return non-empty duplicate objects, with the earliest copy's key as ``original_key``.

    Objects are compared by SHA-256, so only digests are shuffled.
    """
    objects_df = bucket.objects(
        prefix,
        n_bytes=F.length("content").cast("bigint"),
        digest=F.md5("content"),
        sha256=F.sha2("content", 256),
    )
    non_empty_df = materialize(objects_df.filter("n_bytes > 0"))
    earliest_agg = (
        F.min,
        F.struct(*VERSION_ORDER, F.col("object_key").alias("original_key")),
    )
    return (
        with_group_totals(non_empty_df, ["sha256"], "object_key", earliest=earliest_agg)
        .select("object_key", "earliest.original_key", "n_bytes", "digest")
        .filter(F.col("object_key") != F.col("original_key"))
    )


def destination_folder(prefix: str, root: str) -> str:
    name = prefix.strip("/").rpartition("/")[2] or "bucket"
    return f"{root}/destination/{paths.sanitize_path_segment(name)}"


def _changes_since(
    bucket: Bucket, prefix: str, previous_state_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the objects changed since the previous state, and a DataFrame of their keys.

    New and updated objects include their content; deleted ones do not. The listing diff is
    materialized first, so a small diff avoids shuffling object content.
    """
    version = F.struct(*VERSION_ORDER)
    listing_df = bucket.listing(prefix).select("object_key", version.alias("new"))
    joined_df = listing_df.join(
        previous_state_df.select("object_key", version.alias("old")),
        "object_key",
        "full",
    )
    changes_df = materialize(classify_changes(joined_df))
    upserts_df = changes_df.dropna(subset="new").select("object_key", "new.*")
    deletes_df = changes_df.filter("new IS NULL").select("object_key", "old.*")
    return (
        bucket.download(upserts_df).unionByName(deletes_df, allowMissingColumns=True),
        changes_df,
    )


def _copy_objects(bucket: Bucket, prefix: str, folder: str) -> DataFrame:
    objects_df = bucket.objects(prefix).withColumn(
        "relative_key", _relative_key(prefix)
    )
    return parquet_export(
        objects_df.select("relative_key", "last_modified", "content"), folder
    )


def _relative_key(prefix: str) -> Column:
    return F.substr("object_key", F.lit(len(prefix) + 1))
