"""Download feed archives to ``<root>/destination/`` and extract them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.groups import explode_range
from quayside.runtime import materialize, ensure_parallelism
from quayside.sinks.exports import RoutedOutput, export_with_quarantine, parquet_export
from quayside.sources.archives import archive_extract
from quayside.sources.feeds import (
    ARCHIVE_TEMPLATE,
    VERSION_KEY,
    FeedServers,
    is_successful_response,
    unpack_responses,
)
from quayside.storage.blobs import read_files, write_files


def download_latest(
    servers: FeedServers, root: str, template: str = ARCHIVE_TEMPLATE
) -> DataFrame:
    """Download the version in each feed's latest pointer to ``archives/<feed>/latest.zip``.

    Returns a report, also written under ``<root>/reports/``, with one row per request, its ``ok``
    flag and the ``path`` of the saved file. Failed requests write no file.
    """
    responses = servers.fetch(materialize(servers.latest_versions()), template)
    return _save_responses(responses, F.lit("latest"), root, "latest_download")


def download_versions(
    servers: FeedServers,
    versions: DataFrame,
    root: str,
    template: str = ARCHIVE_TEMPLATE,
) -> DataFrame:
    """Like `download_latest`, but save the given versions as ``archives/<feed>/<version>.zip``."""
    responses = servers.fetch(materialize(versions), template)
    return _save_responses(responses, F.col("feed_version"), root, "version_download")


def download_range(
    servers: FeedServers,
    first: int,
    last: int,
    root: str,
    template: str = ARCHIVE_TEMPLATE,
) -> DataFrame:
    """Download versions ``first`` through ``last``, inclusive, of every feed."""
    ranges = servers.feeds().withColumns({"first": F.lit(first), "last": F.lit(last)})
    versions = explode_range(ranges, "first", "last", "feed_version")
    return download_versions(servers, versions, root, template)


def read_downloads(report: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` of each saved file to a download report."""
    return read_files(ensure_parallelism(report).drop("n_bytes"), f"{root}/destination")


def unzip_latest(report: DataFrame, root: str) -> RoutedOutput:
    """Extract the archives saved by `download_latest` into the ``destination/latest`` table.

    Members of different feeds are distinguished by ``feed_id``. The table is fully overwritten, so
    no stale members from earlier versions remain.
    """
    downloads = read_downloads(report.select(*VERSION_KEY, "http_status", "path"), root)
    return _export_members(downloads, f"{root}/destination/latest")


def extract_responses(responses: DataFrame, root: str) -> RoutedOutput:
    """Extract responses directly into ``destination/members/`` without saving the archives."""
    return _export_members(responses, f"{root}/destination/members")


def _save_responses(
    responses: DataFrame, file_stem: Column, root: str, report_name: str
) -> DataFrame:
    path = F.format_string("archives/%d/%s.zip", "feed_id", file_stem)
    with_paths = responses.withColumns(
        {"ok": is_successful_response(), "path": F.when(is_successful_response(), path)}
    )
    return parquet_export(
        write_files(with_paths, f"{root}/destination"), f"{root}/reports/{report_name}"
    )


def _export_members(responses: DataFrame, folder: str) -> RoutedOutput:
    """Export archive members and quarantine errors.

    Members are stored as rows of chunks, so their names pose no path traversal risk.
    """
    members = unpack_responses(responses, archive_extract)
    members = members.dropna(how="all", subset=["member", "error"])
    return export_with_quarantine(members, folder, F.col("error").isNotNull())
