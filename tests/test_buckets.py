import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from quayside.datasets.deliveries import find_missing_deliveries
from quayside.plans import object_loads
from quayside.sinks.mirror import ObjectMirror
from quayside.sources.buckets import FolderBucket, VersionedBucket
from quayside.storage.blobs import write_files
from quayside.streaming.objects import CHANGE_SCHEMA
from tests.support import assert_rows, create_df, get_shuffle_write_bytes

PREFIX = "org/sales/"
OBJECTS = {
    "a/x.csv": b"1",
    "b/x.csv": b"2",
    "b/deep/er/_SUCCESS": b"",
    ".hidden": b"\x00\xff",
    "résumé [v=2] 100%+.csv.gz": b"not compressed",
}


def make_bucket(spark, folder, objects):
    """Create a folder bucket with ``objects`` under ``PREFIX`` and two objects outside it.

    All files share one modification time, so an overwrite is detected only if the size changes.
    """
    objects_outside_prefix = {
        "org/sales_archive/old.csv": b"0",
        "org/Sales/stray.csv": b"0",
    }
    for key, content in (
        {PREFIX + key: content for key, content in objects.items()}
        | objects_outside_prefix
    ).items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
        os.utime(folder / key, (86_400, 86_400))
    return FolderBucket(spark, str(folder))


@pytest.fixture
def before(spark, tmp_path):
    return make_bucket(spark, tmp_path / "before 1%", OBJECTS)


@pytest.fixture
def after(spark, tmp_path):
    return make_bucket(
        spark, tmp_path / "after", {"a/x.csv": b"1", "b/x.csv": b"22", "new": b"3"}
    )


def test_listing_includes_empty_hidden_and_special_character_files(before):
    listing_df = before.listing(PREFIX).drop("version_id")
    assert_rows(
        listing_df,
        [
            (PREFIX + key, datetime(1970, 1, 2), len(content))
            for key, content in OBJECTS.items()
        ],
    )
    assert before.listing("org/sal", ".csv").count() == 3
    assert before.listing("nowhere/").count() == 0


def test_listing_missing_bucket_raises(spark, root):
    with pytest.raises(Exception, match="No such file"):
        FolderBucket(spark, root).listing(PREFIX)


def test_snapshot_load_overwrites_previous_snapshot(before, after, root):
    first_df = object_loads.full_load_snapshot(before, PREFIX, root)
    assert_rows(first_df.drop("last_modified"), OBJECTS.items())
    second_df = object_loads.full_load_snapshot(after, PREFIX, root)
    assert_rows(
        second_df.drop("last_modified"),
        [("a/x.csv", b"1"), ("b/x.csv", b"22"), ("new", b"3")],
    )
    assert Path(root, "destination/sales/snapshot/_SUCCESS").exists()


def test_incomplete_date_partition_is_skipped_until_reloaded(
    spark, before, after, root
):
    def count_by_ingestion_date():
        return (
            object_loads.read_dated_loads(spark, PREFIX, root)
            .groupBy("ingestion_date")
            .count()
        )

    monday = date(2025, 12, 1)
    tuesday = date(2025, 12, 2)
    loaded_df = object_loads.full_load_dated(before, PREFIX, root, monday)
    writer_without_marker = loaded_df.limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{root}/destination/sales/ingestion_date={tuesday}")
    assert_rows(count_by_ingestion_date(), [(monday, 5)])
    object_loads.full_load_dated(after, PREFIX, root, tuesday)
    assert_rows(count_by_ingestion_date(), [(monday, 5), (tuesday, 3)])


def test_sync_copies_only_changed_objects(spark, before, after, root):
    def sync_and_count(bucket):
        actions_df = object_loads.sync_objects(
            bucket, PREFIX, ObjectMirror(spark, root)
        )
        return actions_df.groupBy("action").count()

    assert_rows(sync_and_count(before), [("added", 5)])
    assert_rows(
        sync_and_count(after),
        [("unchanged", 1), ("replaced", 1), ("added", 1), ("deleted", 3)],
    )
    assert_rows(sync_and_count(after), [("unchanged", 3)])

    mirror = ObjectMirror(spark, root)
    assert_rows(
        mirror.table.read().filter("load_no > 1").select("content").dropna(),
        [(b"22",), (b"3",)],
    )
    on_disk_df = spark.read.parquet(*map(str, Path(root).rglob("*.parquet")))
    for stored_df in (mirror.objects(), on_disk_df):
        assert_rows(stored_df.select("content").dropna(), [(b"1",), (b"22",), (b"3",)])


def test_snapshot_load_does_not_shuffle_object_content(spark, root):
    last_modified = datetime(2025, 1, 1)
    history = [
        (version_id, f"{PREFIX}{version_id % 190}", last_modified, os.urandom(50_000))
        for version_id in range(200)
    ]
    create_df(spark, CHANGE_SCHEMA, *history).write.parquet(f"{root}/history")
    bucket = VersionedBucket(spark.read.parquet(f"{root}/history"))
    initial_shuffle_bytes = get_shuffle_write_bytes(spark)
    snapshot_df = object_loads.full_load_snapshot(bucket, PREFIX, root)
    assert (
        0 < get_shuffle_write_bytes(spark) - initial_shuffle_bytes < 0.01 * 200 * 50_000
    )
    assert_rows(snapshot_df.select("content"), [row[3:] for row in history[10:]])


def test_missing_deliveries_include_deleted_first_file_and_exclude_weeks_not_yet_due(
    spark,
):
    changes = [
        ("a/sales_2025-09-07.csv", b"x"),
        ("a/sales_2025-09-07.csv", None),
        ("a/sales_2025-09-14.csv", b"x"),
        ("a/sales_2025-09-28.csv", b"x"),
        ("b/sales_2025-09-21.csv", b"x"),
        ("c/sales_2025-10-05.csv", b"x"),
    ]
    last_modified = datetime(2025, 10, 7)
    history = [
        (version_id, PREFIX + key, last_modified, content)
        for version_id, (key, content) in enumerate(changes)
    ]
    bucket = VersionedBucket(create_df(spark, CHANGE_SCHEMA, *history))
    assert_rows(
        find_missing_deliveries(bucket, PREFIX, last_due=date(2025, 9, 28)),
        [("a", date(2025, 9, 1)), ("a", date(2025, 9, 15)), ("b", date(2025, 9, 22))],
    )


def test_download_folder_is_idempotent(spark, tmp_path, root):
    objects = OBJECTS | {"n" * 255: b"longest name"}
    source_root = make_bucket(spark, tmp_path / "source", objects).root
    for _ in range(2):
        target_bucket = object_loads.download_folder(spark, source_root, PREFIX, root)
    assert target_bucket.root == f"{root}/destination/sales/snapshot"
    assert_rows(
        target_bucket.objects("").select("object_key", "content"), objects.items()
    )


def test_download_objects_writes_plain_files_and_skips_unsafe_keys(spark, root):
    objects = OBJECTS | {"../escape": b"x", "a//b": b"x"}
    history = [
        (1, PREFIX + key, datetime(2025, 1, 1), content)
        for key, content in objects.items()
    ]
    bucket = VersionedBucket(create_df(spark, CHANGE_SCHEMA, *history))
    skipped_df = object_loads.download_objects(bucket, PREFIX, root).filter(
        "path IS NULL"
    )
    assert_rows(
        skipped_df.select("object_key"), [(PREFIX + "../escape",), (PREFIX + "a//b",)]
    )
    files = [path for path in Path(root).rglob("*") if path.is_file()]
    assert {str(path.relative_to(root)): path.read_bytes() for path in files} == OBJECTS


def test_write_files_rejects_path_traversal(spark, root):
    with pytest.raises(PythonException, match="outside the destination"):
        write_files(
            create_df(spark, "path string, content binary", ("a/../../x", b"")), root
        ).collect()
