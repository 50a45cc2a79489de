"""Streaming queries that process three out-of-order batches, restarting after each."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.datasets import coffee_sales, music_store, school_marks
from quayside.functions.text import fingerprint
from quayside.functions.times import timestamp_ntz_literal
from quayside.queries import inputs
from quayside.runtime import scratch_folder
from quayside.sinks.mirror import ObjectMirror
from quayside.sinks.table import StoredTable
from quayside.sinks.zone import LandingZone
from quayside.sources.feeds import VERSION_KEY
from quayside.sources.parquet import read_dataset
from quayside.streaming import feeds, objects, students, tables
from quayside.streaming.inbox import replay
from quayside.streaming.replica import Replica

CDC_BATCH_CUTOFFS = date(2025, 12, 3), date(2025, 12, 5)


def stream_coffee_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed sales to a table, deduplicating by key, and return its rows."""
    root = scratch_folder(spark, "sales-stream")
    path = f"{root}/coffee_sales"

    def job(stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        sales = stream.withColumn("arrival_date", F.to_date("recorded_at"))
        return tables.append_once(
            sales, path, coffee_sales.ROW_KEY, checkpoint, ["arrival_date"]
        )

    _replay_as_stream(
        inputs.read_sales(spark, data_dir),
        "recorded_at",
        coffee_sales.SCHEMA,
        root,
        job,
    )
    return StoredTable(spark, path).read().drop("arrival_date")


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of total and late-arriving rows per store and arrival date."""
    root = scratch_folder(spark, "arrival-stream")
    path = f"{root}/arrivals"

    def job(stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        sales = stream.withColumn("arrival_date", F.to_date("recorded_at"))
        keys = ["store_id", "arrival_date"]
        metrics = coffee_sales.arrival_metrics()
        return tables.keep_totals(
            sales, path, keys, metrics, checkpoint, ["arrival_date"]
        )

    _replay_as_stream(
        inputs.read_sales(spark, data_dir),
        "recorded_at",
        coffee_sales.SCHEMA,
        root,
        job,
    )
    return StoredTable(spark, path).read()


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed JSON files and count files, quarantined files and students per day."""
    root = scratch_folder(spark, "json-stream")
    files = read_dataset(spark, data_dir, "class_documents")
    job = partial(students.ingest_students, folder=root)
    _replay_as_stream(files, "arrived_at", school_marks.FILE_SCHEMA, root, job)
    return students.summarize_ingestion(spark, root)


def stream_objects_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bucket's writes and deletes into a mirror and list its objects."""
    root = scratch_folder(spark, "bucket-stream")
    changes = read_dataset(spark, data_dir, "sales_objects")
    job = partial(
        objects.mirror_changes, prefix=inputs.SALES_PREFIX, path=f"{root}/mirror"
    )
    _replay_as_stream(changes, "last_modified", objects.CHANGE_SCHEMA, root, job)
    mirrored = ObjectMirror(spark, f"{root}/mirror").objects()
    return mirrored.select("object_key", "version_id", "last_modified", *fingerprint())


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version announced in the poll stream and whether it was landed."""
    root = scratch_folder(spark, "poll-stream")
    servers = inputs.open_feed_servers(spark, data_dir)
    job = partial(feeds.land_announced, servers=servers, root=root)
    _replay_as_stream(servers.polls, "polled_at", feeds.POLL_SCHEMA, root, job)
    landed = LandingZone(spark, root).archives().select(*VERSION_KEY, *fingerprint())
    return (
        feeds.read_announced_versions(spark, root)
        .join(landed, VERSION_KEY, "left")
        .select(
            *VERSION_KEY,
            "first_polled_at",
            F.isnotnull("digest").alias("landed"),
            "digest",
        )
    )


def stream_db_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC log to a replica of the music store database and return all its rows."""
    root = scratch_folder(spark, "replica-stream")
    replica = Replica(spark, f"{root}/replica", music_store.PRIMARY_KEYS)
    replica.copy_from(inputs.open_music_store(spark, data_dir))

    cdc_log = read_dataset(spark, data_dir, "store_changes")
    before_first, before_second = (
        F.col("committed_at") < timestamp_ntz_literal(day) for day in CDC_BATCH_CUTOFFS
    )
    batches = map(
        cdc_log.where,
        [before_first, ~before_second.eqNullSafe(True), before_second & ~before_first],
    )
    job = partial(replica.follow, checkpoint=f"{root}/checkpoint")
    replay(batches, f"{root}/inbox", cdc_log.schema.toDDL(), job)

    table_dfs = [
        replica.read(name).withColumns(
            {"table_name": F.lit(name), "row_id": F.col(key)}
        )
        for name, key in replica.keys.items()
    ]
    value_cols = cdc_log.drop(
        "change_id", "committed_at", "table_name", "operation"
    ).columns
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    return combined.select("table_name", "row_id", "change_id", *value_cols)


def _replay_as_stream(
    df: DataFrame,
    timestamp_col: str,
    schema: str,
    root: str,
    job: Callable[..., DataStreamWriter],
) -> None:
    before_november = inputs.before(df, timestamp_col, inputs.NOVEMBER)
    batches = [
        inputs.before(before_november, timestamp_col, inputs.OCTOBER),
        inputs.since(df, timestamp_col, inputs.NOVEMBER),
        inputs.since(before_november, timestamp_col, inputs.OCTOBER),
    ]
    replay(
        batches, f"{root}/inbox", schema, partial(job, checkpoint=f"{root}/checkpoint")
    )
