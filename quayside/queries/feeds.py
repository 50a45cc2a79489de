"""Queries that download transit feeds and manage their landing zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import fingerprint
from quayside.plans import feed_downloads, feed_landing
from quayside.queries import inputs
from quayside.runtime import scratch_folder
from quayside.sinks.zone import LandingZone
from quayside.sources.archives import fingerprint_members
from quayside.sources.feeds import VERSION_KEY, RecordedFeeds
from quayside.sources.parquet import read_dataset

VERSION_RANGE = 930, 939
SECOND_BATCH_START = date(2025, 10, 15)


def feed_latest_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the version in each feed's pointer and return its status, size and checksum."""
    root = scratch_folder(spark, "latest")
    report = feed_downloads.download_latest(
        inputs.open_feed_servers(spark, data_dir), root
    )
    downloads = feed_downloads.read_downloads(report, root)
    return downloads.select(*VERSION_KEY, "http_status", "ok", *fingerprint())


def feed_range_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download versions 930 to 939 of every feed and return their status, size and checksum."""
    servers = RecordedFeeds(read_dataset(spark, data_dir, "feed_archives"))
    root = scratch_folder(spark, "range")
    report = feed_downloads.download_range(servers, *VERSION_RANGE, root)
    downloads = feed_downloads.read_downloads(report, root)
    return downloads.select(
        *VERSION_KEY, "url_path", "http_status", "ok", *fingerprint()
    )


def feed_latest_unzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download and extract each feed's latest archive, then fingerprint its members."""
    root = scratch_folder(spark, "unzip")
    report = feed_downloads.download_latest(
        inputs.open_feed_servers(spark, data_dir), root
    )
    members = feed_downloads.unzip_latest(report, root).table
    return fingerprint_members(members, *VERSION_KEY)


def feed_response_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every response in memory and fingerprint the archive members."""
    responses = inputs.read_feed_responses(spark, data_dir)
    root = scratch_folder(spark, "extract")
    members = feed_downloads.extract_responses(responses, root).table
    return fingerprint_members(members, *VERSION_KEY)


def feed_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty landing zone with each feed's ten latest versions and list its archives."""
    zone = _create_scratch_zone(spark)
    feed_landing.feed_backfill(inputs.open_feed_servers(spark, data_dir), zone)
    return zone.archives().select(*VERSION_KEY, *fingerprint())


def feed_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions taken by two incremental runs after an initial load on 1 November."""
    servers = inputs.open_feed_servers(spark, data_dir)
    zone = _create_scratch_zone(spark)
    feed_landing.feed_backfill(servers.before(inputs.NOVEMBER), zone)
    first_run = feed_landing.feed_incremental_load(servers, zone)
    return first_run.union(feed_landing.feed_incremental_load(servers, zone))


def feed_versioned_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land two overlapping batches and return each version with the batch that last wrote it."""
    responses = inputs.read_feed_responses(spark, data_dir)
    zone = _create_scratch_zone(spark)
    zone.land(inputs.before(responses, "published_at", inputs.NOVEMBER))
    zone.land(inputs.since(responses, "published_at", SECOND_BATCH_START))
    return zone.archives().select(*VERSION_KEY, "batch_no", *fingerprint())


def feed_landed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all available archives and list their versions, flagging each feed's latest."""
    zone = _create_scratch_zone(spark)
    zone.land(inputs.read_feed_responses(spark, data_dir))
    return feed_landing.landed_versions(zone)


def feed_pending_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known versions missing from a landing zone loaded on 1 November."""
    servers = inputs.open_feed_servers(spark, data_dir)
    zone = _create_scratch_zone(spark)
    zone.land(servers.before(inputs.NOVEMBER).archives)
    return feed_landing.pending_versions(servers.known_versions(), zone.versions())


def feed_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land only the announced versions, backfill the gaps and return each request's outcome."""
    servers = inputs.open_feed_servers(spark, data_dir)
    zone = _create_scratch_zone(spark)
    zone.land(servers.fetch(servers.announced().select(*VERSION_KEY).distinct()))
    requests = zone.with_content(feed_landing.fill_gaps(servers, zone))
    action = F.col("event").alias("action")
    digest = F.md5("content").alias("digest")
    return requests.select(*VERSION_KEY, action, digest)


def feed_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a ten-version retention policy and summarize removed and retained versions per feed."""
    zone = _create_scratch_zone(spark)
    zone.land(inputs.read_feed_responses(spark, data_dir))
    removed = feed_landing.apply_retention(zone, keep=10, delete_files=True)
    removed_counts = removed.groupBy("feed_id").agg(F.count("*").alias("n_removed"))
    retained_stats = (
        zone.archives()
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_kept"),
            F.min("feed_version").alias("oldest_kept"),
            F.max("feed_version").alias("newest_kept"),
            F.sum(F.length("content")).alias("bytes_kept"),
        )
    )
    return removed_counts.join(retained_stats, "feed_id", "right").fillna(
        0, "n_removed"
    )


def feed_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention, then audit every file in the landing zone against its journal."""
    zone = _create_scratch_zone(spark)
    zone.land(inputs.read_feed_responses(spark, data_dir))
    feed_landing.apply_retention(zone, keep=10)
    return zone.audit()


def _create_scratch_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, scratch_folder(spark, "zone"))
