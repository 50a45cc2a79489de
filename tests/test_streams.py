"""Test stream recovery by interrupting each stream mid-batch, restarting it and resending rows."""

import os
from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside import runtime
from quayside.datasets.school_marks import FILE_SCHEMA
from quayside.sinks.merge import merge
from quayside.sinks.mirror import ObjectMirror
from quayside.sinks.table import StoredTable
from quayside.sinks.zone import LandingZone
from quayside.sources.feeds import RecordedFeeds
from quayside.sources.parquet import ParquetDatabase
from quayside.streaming import feeds, objects, students, tables
from quayside.streaming.inbox import run_available_now, read_inbox, replay
from quayside.streaming.replica import Replica
from tests.support import all_stages, assert_rows, create_df, stop_before

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)
CHANGE_SCHEMA = (
    "change_id bigint, committed_at timestamp_ntz, table_name string, operation string,"
    " id bigint, target string"
)


def run_with_restart(spark, root, job, schema, batches, stop_at="_receipts"):
    first_batch, second_batch, third_batch = (
        [create_df(spark, schema, *rows)] for rows in batches
    )
    stream_args = f"{root}/inbox", schema, partial(job, checkpoint=f"{root}/checkpoint")
    replay(first_batch, *stream_args)
    with stop_before(stop_at):
        replay(second_batch, *stream_args)
    replay(third_batch, *stream_args)


def make_key_count_job(root):
    aggregations = {"n": (F.sum, F.lit(1))}
    return partial(
        tables.keep_totals, path=f"{root}/table", keys=["key"], totals=aggregations
    )


def make_replica(source_df, root, table_names):
    """Return a replica with each table seeded from ``source_df``, and a function to send it a batch."""
    spark = source_df.sparkSession
    for table_name in table_names:
        source_df.write.parquet(f"{root}/{table_name}.parquet")
    replica = Replica(spark, f"{root}/replica", dict.fromkeys(table_names, "id"))
    replica.copy_from(ParquetDatabase(spark, root))
    stream_args = (
        f"{root}/inbox",
        CHANGE_SCHEMA,
        partial(replica.follow, checkpoint=f"{root}/checkpoint"),
    )
    return replica, lambda *changes: replay(
        [create_df(spark, CHANGE_SCHEMA, *changes)], *stream_args
    )


def test_each_key_is_appended_once(spark, root):
    job = partial(tables.append_once, path=f"{root}/table", keys=["key"])
    run_with_restart(
        spark, root, job, "key int", [[(1,), (1,)], [(1,), (2,)], [(2,), (0,), (1,)]]
    )
    assert_rows(StoredTable(spark, f"{root}/table").read(), [(0,), (1,), (2,)])


def test_append_prunes_partitions_and_removes_scratch_dirs(spark, root, monkeypatch):
    def send_batch(*days):
        batch_df = create_df(
            spark, "key int, day int", *((day * 10, day) for day in days)
        )
        job = partial(
            tables.append_once, path=f"{root}/table", keys=["key"], partition_by=["day"]
        )
        job = partial(job, checkpoint=f"{root}/state")
        replay([batch_df], f"{root}/inbox", "key int, day int", job)

    scratch_dirs = (f"{root}/steps/{i}" for i in count())
    monkeypatch.setattr(runtime, "scratch_folder", lambda *_: next(scratch_dirs))
    send_batch(1, 2, 3)
    for file in Path(root).glob("table/*/day=2/*.parquet"):
        # Corrupt this partition on purpose so the next batch fails if it reads it.
        file.write_bytes(b"no longer Parquet")
    send_batch(1, 3, 4)
    stored_df = StoredTable(spark, f"{root}/table").read().filter("day != 2")
    assert_rows(stored_df, [(10, 1), (30, 3), (40, 4)])
    assert not list(Path(root, "steps").iterdir())


def test_replica_handles_out_of_order_changes(spark, root):
    source_df = create_df(spark, "id int, v string", (1, "a"), (2, "b"), (3, "c"))
    source_df.write.parquet(f"{root}/t.parquet")
    replica = Replica(spark, f"{root}/replica", {"t": "id"})
    replica.copy_from(ParquetDatabase(spark, root))
    invalid_changes = [(6, LATE, "T", "insert", 9, ""), (7, LATE, "t", "merge", 9, "")]
    invalid_changes += [(8, LATE, "t", "delete", None, "")]
    batches = [
        [
            (1, LATE, "t", "delete", 1, None),
            (2, None, "t", "delete", 3, None),
            invalid_changes[0],
        ],
        [
            (3, LATE, "t", "update", 2, None),
            (4, LATE, "t", "update", 4, "new"),
            *invalid_changes,
        ],
        [
            (5, EARLY, "t", "insert", 1, "stale"),
            (4, LATE, "t", "update", 4, "new"),
            *invalid_changes,
        ],
    ]
    schema = "change_id bigint, committed_at timestamp_ntz, table_name string, operation string"
    run_with_restart(
        spark, root, replica.follow, f"{schema}, id int, v string", batches, "quar"
    )
    assert_rows(replica.read("t"), [(2, None, 3), (3, "c", None), (4, "new", 4)])
    expected_errors = [(6, "unknown_table"), (7, "unknown_operation"), (8, "no_key")]
    assert_rows(replica.quarantine().select("change_id", "fault"), expected_errors)


def test_replica_scans_batch_once_and_each_table_reads_only_its_changes(spark, root):
    _, send_batch = make_replica(
        spark.range(1).withColumn("target", F.lit("old")), root, "abc"
    )
    with all_stages(spark) as stages:
        send_batch(*((i, LATE, "abcx"[i % 4], "insert", i, "new") for i in range(4000)))
    assert 4000 < sum(stage.inputRecords() for stage in stages) < 3.1 * 4000
    (split_stage,) = (stage for stage in stages if stage.inputRecords() == 4000)
    assert split_stage.peakExecutionMemory() == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_replica_avoids_shuffles_and_extra_scans_of_unchanged_rows(spark, root):
    replica, send_batch = make_replica(
        spark.range(20_000).withColumn("target", F.lit("old")), root, "t"
    )
    for start_id in (0, 1):
        with all_stages(spark) as stages:
            send_batch(
                *(
                    (i, LATE, "t", "update", i, "new")
                    for i in range(start_id, 20_000, 500)
                )
            )
        # The table is scanned twice: once to read the keys and once to copy the rows.
        assert 20_000 < sum(stage.inputRecords() for stage in stages) < 2.1 * 20_000
        assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
    assert_rows(
        replica.read("t").groupBy("target").count(), [("old", 19_920), ("new", 80)]
    )


def test_replica_handles_duplicate_ids_null_ids_and_empty_batch(spark, root):
    unchanged_rows = [(None, "a"), (1, "b")] * 2
    source_df = create_df(
        spark, "id bigint, target string", *unchanged_rows, (2, "c"), (2, "c")
    )
    replica, send_batch = make_replica(source_df.coalesce(1), root, "t")
    send_batch((1, None, "t", "delete", 1, None))
    assert_rows(replica.quarantine(), [])
    send_batch((None, LATE, "t", "update", 2, "new"), (2, LATE, None, None, 1, "odd"))
    send_batch((3, EARLY, "t", "delete", 2, None), (4, LATE, "", "insert", 1, ""))
    assert_rows(replica.read("t").drop("change_id"), [*unchanged_rows, (2, "new")])
    invalid_changes = [(2, LATE, None, None, 1, "odd"), (4, LATE, "", "insert", 1, "")]
    assert_rows(
        replica.quarantine(), [(*change, "unknown_table") for change in invalid_changes]
    )


def test_inbox_reads_file_with_old_modification_time(spark, root):
    job = partial(
        tables.append_once,
        path=f"{root}/table",
        keys=["id"],
        checkpoint=f"{root}/state",
    )
    replay([spark.range(1)], f"{root}/inbox", "id bigint", job)
    pq.write_table(pa.table({"id": [1]}), f"{root}/inbox/old.parquet")
    os.utime(f"{root}/inbox/old.parquet", (0, 0))
    run_available_now(job(read_inbox(spark, f"{root}/inbox", "id bigint")))
    assert_rows(StoredTable(spark, f"{root}/table").read(), [(0,), (1,)])


def test_totals_count_each_row_once(spark, root):
    batches = [[(1,), (None,)], [(None,), (2,)], [(2,), (None,)]]
    run_with_restart(spark, root, make_key_count_job(root), "key int", batches)
    assert_rows(StoredTable(spark, f"{root}/table").read(), [(1, 1), (2, 2), (None, 3)])


def test_batch_written_but_not_checkpointed_is_not_double_counted(
    spark, root, monkeypatch
):
    def merge_then_fail(*args, **kwargs):
        merge(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    def send_batch(stream_name):
        job = partial(
            make_key_count_job(root), checkpoint=f"{root}/{stream_name}/checkpoint"
        )
        replay(
            [create_df(spark, "key int", (1,))],
            f"{root}/{stream_name}/inbox",
            "key int",
            job,
        )

    monkeypatch.setattr(tables, "merge", merge_then_fail)
    with pytest.raises(Exception, match="stopped by the test"):
        send_batch("first")
    monkeypatch.undo()
    send_batch("first")
    send_batch("second")
    assert_rows(StoredTable(spark, f"{root}/table").read(), [(1, 3)])


def test_failure_between_sink_writes_does_not_duplicate_students(spark, root):
    files = [
        (1, "flat", LATE, "[{}]"),
        (2, "flat", LATE, "[{}, {}]"),
        (3, "flat", LATE, "[{"),
    ]
    batches = [files[:1] * 2, files, [*files, (4, "flat", EARLY, "[]")]]
    job = partial(students.ingest_students, folder=root)
    run_with_restart(spark, root, job, FILE_SCHEMA, batches, stop_at="files/_receipts")
    expected = [
        ("flat", date(2025, 1, 2), 3, 1, 3),
        ("flat", date(2025, 1, 1), 1, 0, 0),
    ]
    assert_rows(students.summarize_ingestion(spark, root), expected)
    assert_rows(StoredTable(spark, f"{root}/quarantine").read(), files[2:])


def test_late_changes_do_not_overwrite_newer_or_restore_deleted_objects(spark, root):
    batches = [
        [(5, "p/kept", LATE, b"new"), (6, "p/deleted", LATE, None)] * 2,
        [
            (7, "p/kept", EARLY, None),
            (8, "p/deleted", EARLY, b"old"),
            (9, "p/tied", LATE, b"wins"),
        ],
        [
            (4, "p/kept", LATE, b"old"),
            (3, "p/tied", LATE, None),
            (2, "q/other", LATE, b""),
        ],
    ]
    job = partial(objects.mirror_changes, prefix="p/", path=f"{root}/mirror")
    run_with_restart(spark, root, job, objects.CHANGE_SCHEMA, batches)
    mirrored_df = (
        ObjectMirror(spark, f"{root}/mirror").objects().select("object_key", "content")
    )
    assert_rows(mirrored_df, [("p/kept", b"new"), ("p/tied", b"wins")])


def test_announced_feed_version_is_landed_once(spark, root):
    schema = "feed_id bigint, feed_version bigint, http_status int, content binary"
    servers = RecordedFeeds(
        create_df(spark, schema, (1, 5, 200, b"a"), (1, 6, 200, b"b"))
    )
    batches = [
        [(1, LATE, "5")],
        [(1, LATE, "6"), (1, LATE, "junk")],
        [(1, EARLY, "005")],
    ]
    job = partial(feeds.land_announced, servers=servers, root=root)
    run_with_restart(
        spark, root, job, feeds.POLL_SCHEMA, batches, stop_at="_announcements"
    )
    assert_rows(
        feeds.read_announced_versions(spark, root), [(1, 5, EARLY), (1, 6, LATE)]
    )
    journal_df = LandingZone(spark, root).journal().select("feed_version", "event")
    assert_rows(journal_df, [(5, "loaded"), (6, "loaded")])
