"""Versioned feeds: servers that publish numbered ZIP archives and a pointer to the latest."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import cast_if_matches, trim_whitespace
from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.groups import latest_per_key

VERSION_KEY = ["feed_id", "feed_version"]

# Where a feed's server keeps the latest version number and each version's archive.
POINTER_PATH = "static/latest/version.txt"
ARCHIVE_TEMPLATE = "static/{version}/google_transit.zip"


class FeedServers(Protocol):
    """The servers of many feeds, each known by a numeric ``feed_id``."""

    def feeds(self) -> DataFrame:
        """Every ``feed_id``."""

    def latest_versions(self) -> DataFrame:
        """The ``feed_version`` that each feed's pointer names, if it names one."""

    def fetch(self, versions: DataFrame, template: str = ARCHIVE_TEMPLATE) -> DataFrame:
        """One row per requested version, adding ``url_path``, ``http_status`` and ``content``.

        A failed request is a row like any other; its status is null if no answer came.
        """


@dataclass(frozen=True)
class RecordedFeeds:
    """Servers whose answers were recorded as tables.

    ``archives`` has one row per feed and version; any other version answers 404. ``polls`` has
    the ``body`` that each pointer gave when it was ``polled_at``.
    """

    archives: DataFrame
    polls: DataFrame | None = None

    def before(self, time: date | datetime) -> RecordedFeeds:
        """The servers as they answered just before ``time``."""
        polls = (
            None
            if self.polls is None
            else self.polls.filter(F.col("polled_at") < timestamp_ntz_literal(time))
        )
        return RecordedFeeds(
            self.archives.filter(F.col("published_at") < timestamp_ntz_literal(time)),
            polls,
        )

    def feeds(self) -> DataFrame:
        return self.archives.select("feed_id").distinct()

    def latest_versions(self) -> DataFrame:
        """The last valid poll counts, and of two at one time the greater number."""
        order = ["polled_at", "feed_version"]
        return latest_per_key(self.announced(), ["feed_id"], order).select(*VERSION_KEY)

    def announced(self) -> DataFrame:
        if self.polls is None:
            raise ValueError("no polls of the feeds' pointers were recorded")
        return parse_announcements(self.polls)

    def known_versions(self) -> DataFrame:
        """The versions that were requested or announced, some of them more than once."""
        return self.archives.select(*VERSION_KEY).union(
            self.announced().select(*VERSION_KEY)
        )

    def fetch(self, versions: DataFrame, template: str = ARCHIVE_TEMPLATE) -> DataFrame:
        """Pass stored requests: their size is then known, so a few of them shuffle no archive."""
        requests = versions.withColumn("url_path", url_path(template))
        answers = self.archives.select(*VERSION_KEY, "http_status", "content")
        unknown = requests.join(answers, VERSION_KEY, "left_anti")
        return requests.join(answers, VERSION_KEY).unionByName(
            unknown.withColumn("http_status", F.lit(404)), allowMissingColumns=True
        )


def url_path(template: str) -> Column:
    """Fill each row's ``feed_version`` into a template's ``{version}``."""
    return F.replace(
        F.lit(template), F.lit("{version}"), F.col("feed_version").cast("string")
    )


def parse_pointer_version(body: Column) -> Column:
    """The number in a pointer's answer; null for an error page or anything else."""
    return cast_if_matches(trim_whitespace(body), "[0-9]{1,18}", "bigint")


def parse_announcements(polls: DataFrame) -> DataFrame:
    """``feed_id``, ``feed_version`` and ``polled_at`` of the polls that name a version."""
    version = parse_pointer_version(F.col("body")).alias("feed_version")
    return polls.select("feed_id", version, "polled_at").dropna(subset="feed_version")


def unpack_responses(
    responses: DataFrame, unpack: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an archive reader. A response whose status is not 200 has that as its ``error``."""
    is_answer = F.col("http_status").eqNullSafe(200)
    content = F.when(is_answer, F.col("content")).alias("content")
    refusal = F.coalesce(
        F.concat(F.lit("HTTP status "), "http_status"), F.lit("no answer")
    )
    return (
        unpack(responses.select(*VERSION_KEY, "http_status", content))
        .withColumn("error", F.when(is_answer, F.col("error")).otherwise(refusal))
        .drop("http_status")
    )


def is_successful_response() -> Column:
    """Whether a response has status 200 and at least one byte. Never null."""
    return ((F.col("http_status") == 200) & (F.length("content") > 0)).eqNullSafe(True)
