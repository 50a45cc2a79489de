"""Source readers and run dates shared by the predefined queries."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets.music_store import PRIMARY_KEYS
from quayside.functions.times import timestamp_ntz_literal
from quayside.runtime import ensure_parallelism
from quayside.sources.buckets import VersionedBucket
from quayside.sources.feeds import RecordedFeeds
from quayside.sources.parquet import ParquetDatabase, read_dataset

OCTOBER = date(2025, 10, 1)
NOVEMBER = date(2025, 11, 1)
LAST_TRADING_DAY = date(2025, 11, 30)
RUN_DATE = date(2025, 12, 8)

SALES_PREFIX = "organization/sales/"
CONFIGS = Path(__file__).parent / "configs"


def before(rows: DataFrame, time: str, day: date) -> DataFrame:
    return rows.filter(F.col(time) < timestamp_ntz_literal(day))


def since(rows: DataFrame, time: str, day: date) -> DataFrame:
    return rows.filter(F.col(time) >= timestamp_ntz_literal(day))


def open_music_store(spark: SparkSession, data_dir: str) -> ParquetDatabase:
    return ParquetDatabase(spark, data_dir, list(PRIMARY_KEYS), catalog="db_catalog")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "coffee_sales")


def read_sales_by_run(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Return sales snapshots by run number: as of 1 October, as of 1 November and in full."""
    df = read_sales(spark, data_dir)
    snapshots = [
        before(df, "recorded_at", OCTOBER),
        before(df, "recorded_at", NOVEMBER),
        df,
    ]
    return dict(enumerate(snapshots, start=1))


def read_class_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_dataset(spark, data_dir, "class_documents"))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_dataset(spark, data_dir, "register_workbooks"))


def open_sales_bucket(spark: SparkSession, data_dir: str) -> VersionedBucket:
    return VersionedBucket(read_dataset(spark, data_dir, "sales_objects"))


def read_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_dataset(spark, data_dir, "feed_archives"))


def open_feed_servers(spark: SparkSession, data_dir: str) -> RecordedFeeds:
    archives = read_dataset(spark, data_dir, "feed_archives")
    return RecordedFeeds(archives, polls=read_dataset(spark, data_dir, "feed_pointers"))
