"""Queries that copy, load and validate the sales files in the bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import deliveries
from quayside.functions.text import fingerprint
from quayside.plans import object_loads
from quayside.queries.inputs import (
    LAST_TRADING_DAY,
    NOVEMBER,
    OCTOBER,
    RUN_DATE,
    SALES_PREFIX,
    open_sales_bucket,
)
from quayside.runtime import scratch_folder
from quayside.sinks.mirror import ObjectMirror


def object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every current object under the sales prefix with its size and modification time."""
    listing = open_sales_bucket(spark, data_dir).listing(SALES_PREFIX)
    return listing.select("object_key", "n_bytes", "last_modified")


def objects_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a snapshot as of 1 November, reload it from the current bucket and list its objects."""
    bucket = open_sales_bucket(spark, data_dir)
    root = scratch_folder(spark, "snapshot")
    object_loads.full_load_snapshot(bucket.before(NOVEMBER), SALES_PREFIX, root)
    snapshot = object_loads.full_load_snapshot(bucket, SALES_PREFIX, root)
    return snapshot.select("relative_key", *fingerprint())


def objects_dated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full loads for three ingestion dates, rerun one and list the copied objects."""
    bucket = open_sales_bucket(spark, data_dir)
    root = scratch_folder(spark, "dated")
    for day in (OCTOBER, NOVEMBER, RUN_DATE, NOVEMBER):
        object_loads.full_load_dated(bucket.before(day), SALES_PREFIX, root, day)
    copies = object_loads.read_dated_loads(spark, SALES_PREFIX, root)
    return copies.select("ingestion_date", "relative_key", *fingerprint())


def objects_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync a mirror created on 1 November and return the action for each object."""
    bucket = open_sales_bucket(spark, data_dir)
    mirror = ObjectMirror(spark, scratch_folder(spark, "sync"))
    object_loads.sync_objects(bucket.before(NOVEMBER), SALES_PREFIX, mirror)
    return object_loads.sync_objects(bucket, SALES_PREFIX, mirror)


def objects_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's content under a different object key."""
    return object_loads.find_duplicate_objects(
        open_sales_bucket(spark, data_dir), SALES_PREFIX
    )


def objects_parsed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV files and load their records into one typed table."""
    path = f"{scratch_folder(spark, 'deliveries')}/orders"
    return deliveries.load_orders(
        open_sales_bucket(spark, data_dir), SALES_PREFIX, path
    ).table


def objects_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV header layouts and when each first appeared."""
    return deliveries.detect_header_drift(
        open_sales_bucket(spark, data_dir), SALES_PREFIX
    )


def objects_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for every column in the CSV files."""
    return deliveries.infer_types(open_sales_bucket(spark, data_dir), SALES_PREFIX)


def objects_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted, updated or deleted since 1 November."""
    return deliveries.diff_orders(
        open_sales_bucket(spark, data_dir), SALES_PREFIX, NOVEMBER
    )


def objects_missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks for which a branch's file was never delivered or was deleted."""
    bucket = open_sales_bucket(spark, data_dir)
    return deliveries.find_missing_deliveries(bucket, SALES_PREFIX, LAST_TRADING_DAY)


def delivery_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each CSV file relative to its branch's other files."""
    return deliveries.detect_anomalies(open_sales_bucket(spark, data_dir), SALES_PREFIX)
