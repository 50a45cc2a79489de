"""Streaming ingestion of feed versions announced by pointer polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.plans.feed_landing import land_missing
from quayside.sinks.table import StoredTable
from quayside.sinks.zone import LandingZone
from quayside.sources.feeds import VERSION_KEY, FeedServers, parse_announcements
from quayside.streaming.inbox import build_foreach_batch_writer

POLL_SCHEMA = "feed_id bigint, polled_at timestamp_ntz, body string"


def land_announced(
    polls: DataFrame, servers: FeedServers, root: str, checkpoint: str
) -> DataStreamWriter:
    """Land every version announced by a valid poll and record its earliest poll time.

    A failed download is retried whenever that version is announced again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        announced_df = _deduplicate_announcements(
            batch_df.withColumnRenamed("polled_at", "first_polled_at")
        )
        land_missing(servers, LandingZone(spark, root), announced_df)

        table = _announcements(spark, root)
        if table.exists:
            existing_df = table.read().join(announced_df, VERSION_KEY, "left_semi")
            first_seen_df = _deduplicate_announcements(existing_df).withColumnRenamed(
                "first_polled_at", "noted"
            )
            is_new_or_earlier = F.col("noted").isNull() | (
                F.col("first_polled_at") < F.col("noted")
            )
            announced_df = (
                announced_df.join(first_seen_df, VERSION_KEY, "left")
                .filter(is_new_or_earlier)
                .drop("noted")
            )
        table.append(announced_df)

    return build_foreach_batch_writer(
        parse_announcements(polls), process_batch, checkpoint
    )


def read_announced_versions(spark: SparkSession, root: str) -> DataFrame:
    """Return every version recorded by `land_announced`, with its ``first_polled_at``."""
    return _deduplicate_announcements(_announcements(spark, root).read())


def _announcements(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, f"{root}/gtfs/_announcements")


def _deduplicate_announcements(df: DataFrame) -> DataFrame:
    return df.groupBy(*VERSION_KEY).agg(
        F.min("first_polled_at").alias("first_polled_at")
    )
