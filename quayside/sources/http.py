"""HTTP downloads on the executors, with per-server connection and rate limits."""

from __future__ import annotations

import logging
import random
import threading
import time
import urllib.request
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from http.client import HTTPException, IncompleteRead
from typing import NamedTuple
from urllib.error import HTTPError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import decode_utf8
from quayside.operators.expand import expand_rows
from quayside.runtime import materialize, parallelism
from quayside.sources.feeds import (
    ARCHIVE_TEMPLATE,
    POINTER_PATH,
    parse_pointer_version,
    url_path,
)

log = logging.getLogger(__name__)

# Retryable statuses: request timeout, too many requests, and transient server errors.
_TRANSIENT_STATUSES = {408, 429, 500, 502, 503, 504}

# Sends one request, given its URL, headers and timeout; returns the fields of an `HttpResponse`.
Transport = Callable[[str, Mapping[str, str], float], tuple]


class HttpResponse(NamedTuple):
    status: int
    body: bytes
    retry_after: str | None = None

    def seconds_to_wait(self) -> float:
        """Parse Retry-After (seconds or a date) into a delay, or 0 if it is missing or invalid."""
        with suppress(TypeError, ValueError):
            return max(int(self.retry_after), 0)
        with suppress(TypeError, ValueError):
            return max(
                parsedate_to_datetime(self.retry_after).timestamp() - time.time(), 0
            )
        return 0


def urllib_transport(
    url: str, headers: Mapping[str, str], timeout: float
) -> HttpResponse:
    """Send a GET request. The timeout covers the whole body, so a slow server cannot hang a task."""
    request = urllib.request.Request(url, headers=dict(headers))
    body = bytearray()
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except HTTPError as exc:
        with exc:
            return HttpResponse(exc.code, b"", exc.headers.get("Retry-After"))
    with response:
        while chunk := response.read1(1 << 20):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"no whole answer within {timeout} seconds")
        if len(body) < int(response.headers.get("Content-Length", 0)):
            raise IncompleteRead(body)
        return HttpResponse(response.status or 200, bytes(body))


@dataclass(frozen=True)
class RequestPolicy:
    """Timeout, retry and rate limit settings. Per-server limits apply across the cluster."""

    timeout_seconds: float = 120.0
    max_attempts: int = 3
    backoff_seconds: float = 1.0
    max_retry_after_seconds: float = 300.0
    connections_per_server: int = 4
    requests_per_second: float | None = None
    requests_per_task: int = 8
    headers: Mapping[str, str] = field(default_factory=dict)
    transport: Transport = urllib_transport

    def __post_init__(self) -> None:
        for name in ("max_attempts", "connections_per_server", "requests_per_task"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")


def fetch_urls(requests: DataFrame, policy: RequestPolicy) -> DataFrame:
    """Replace each ``url`` with ``http_status``, ``content``, ``n_attempts`` and the last ``error``.

    Each server's requests are hashed into one slot per allowed connection, and each slot is
    handled by a single task. Responses are materialized before they are returned, so neither a
    downstream step nor a later executor loss triggers another download.
    """
    connections: dict[str, _RateLimitedConnection] = {}

    def fetch(url: str, slot_key: str) -> list[tuple]:
        return [
            connections.setdefault(slot_key, _RateLimitedConnection(policy)).get(url)
        ]

    server = F.lower(F.regexp_extract("url", r"//(?:[^/@]*@)?([^/?#]*)", 1))
    slot_key = F.concat_ws(
        " ", server, F.pmod(F.xxhash64("url"), F.lit(policy.connections_per_server))
    )
    n_partitions = parallelism(requests.sparkSession)
    partitioned = requests.withColumn("_lane", slot_key).repartition(
        n_partitions, "_lane"
    )
    ddl = "http_status int, content binary, n_attempts int, error string"
    return materialize(
        expand_rows(partitioned, ["url", "_lane"], fetch, ddl, policy.requests_per_task)
    )


class _RateLimitedConnection:
    """A connection that sends one request at a time, within its share of the server's rate limit."""

    def __init__(self, policy: RequestPolicy):
        rate = policy.requests_per_second
        self._pause = policy.connections_per_server / rate if rate else 0.0
        self._policy = policy
        self._in_use = threading.Lock()
        self._free_at = 0.0

    def get(self, url: str) -> tuple:
        with self._in_use:
            for attempt in range(1, self._policy.max_attempts + 1):
                if attempt > 1:
                    backoff = self._policy.backoff_seconds * 2 ** (attempt - 2)
                    time.sleep(backoff * random.uniform(0.5, 1.5))
                status, content, error = self._send(url)
                if status and status not in _TRANSIENT_STATUSES:
                    break
            return status, content, attempt, error

    def _send(self, url: str) -> tuple[int | None, bytes | None, str | None]:
        time.sleep(max(0.0, self._free_at - time.monotonic()))
        self._free_at = time.monotonic() + self._pause
        policy = self._policy
        try:
            response = HttpResponse(
                *policy.transport(url, policy.headers, policy.timeout_seconds)
            )
        except (OSError, HTTPException, ValueError) as exc:
            return None, None, repr(exc)
        retry_delay = min(response.seconds_to_wait(), policy.max_retry_after_seconds)
        self._free_at = max(self._free_at, time.monotonic() + retry_delay)
        return response.status, response.body, None


@dataclass(frozen=True)
class HttpFeeds:
    """Live feed servers. ``directory`` has one ``feed_id`` and ``base_url`` per feed."""

    directory: DataFrame
    policy: RequestPolicy = field(default_factory=RequestPolicy)
    pointer_path: str = POINTER_PATH

    def feeds(self) -> DataFrame:
        return self.directory.select("feed_id")

    def latest_versions(self) -> DataFrame:
        """Read each pointer once. Fetching by that version avoids mislabeling a newer release."""
        requests = self.directory.select(
            "feed_id", _build_url(F.lit(self.pointer_path))
        )
        body = F.when(F.col("http_status") == 200, decode_utf8(F.col("content")))
        responses = fetch_urls(requests, self.policy)
        versions = responses.select(
            "feed_id", parse_pointer_version(body).alias("feed_version")
        )
        if n_missing := versions.filter("feed_version IS NULL").count():
            log.warning("the pointers of %d feeds named no version", n_missing)
        return versions.dropna()

    def fetch(self, versions: DataFrame, template: str = ARCHIVE_TEMPLATE) -> DataFrame:
        with_base_url = versions.join(
            self.directory.select("feed_id", "base_url"), "feed_id"
        )
        path = url_path(template)
        requests = with_base_url.select(
            *versions.columns, path.alias("url_path"), _build_url(path)
        )
        return fetch_urls(requests, self.policy)


def _build_url(path: Column) -> Column:
    return F.concat_ws("/", F.regexp_replace("base_url", "/+$", ""), path).alias("url")
