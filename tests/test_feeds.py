import hashlib
import io
import logging
import os
import random
import time
import urllib.request
import zipfile
from datetime import datetime
from http.client import HTTPResponse, IncompleteRead
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayside.datasets import timetables
from quayside.plans import feed_downloads, feed_landing
from quayside.sinks.zone import LandingZone
from quayside.sources.archives import (
    archive_csv_parts,
    archive_extract,
    fingerprint_members,
)
from quayside.sources.delimited import parse_csv_records
from quayside.sources.feeds import ARCHIVE_TEMPLATE, POINTER_PATH, RecordedFeeds
from quayside.sources.http import HttpFeeds, RequestPolicy, fetch_urls, urllib_transport
from tests.support import (
    assert_rows,
    fail_first_task_attempt,
    create_df,
    stop_before,
    make_zip,
)


def make_feed_servers(spark, archives, latest=None):
    """Build RecordedFeeds from {(feed, version): content} and {feed: latest version}."""
    responses = [(*key, 200, content) for key, content in archives.items()]
    polls = [
        (feed, datetime(2025, 1, 1), f"{version}\n")
        for feed, version in (latest or {}).items()
    ]
    return RecordedFeeds(
        create_df(
            spark,
            "feed_id bigint, feed_version bigint, http_status int, content binary",
            *responses,
        ),
        create_df(
            spark, "feed_id bigint, polled_at timestamp_ntz, body string", *polls
        ),
    )


def read_stored_archives(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*.zip")
    }


def write_bare_file(root, version, content):
    file = Path(root, f"gtfs/feed_id=1/feed_version={version}/feed.zip")
    file.parent.mkdir()
    file.write_bytes(content)
    return file


def test_archive_extraction_is_all_or_nothing(spark):
    valid_zip = make_zip(
        ("a", "old"),
        ("d/", ""),
        ("a", "new"),
        ("../b", "skipped"),
        compression=zipfile.ZIP_STORED,
    )
    # Includes deliberately corrupted archives.
    contents = [
        valid_zip,
        valid_zip.replace(b"skipped", b"altered"),
        valid_zip[:50],
        None,
        make_zip(("a", "x" * 99)),
    ]
    archives = create_df(spark, "no int, content binary", *enumerate(contents))
    members = archive_extract(archives, members=["a"], chunk_bytes=50)
    assert_rows(
        members.selectExpr("no", "member", "content", "error IS NOT NULL"),
        [
            (0, None, None, False),
            (0, "a", b"new", False),
            *((no, None, None, True) for no in range(1, 4)),
            (4, None, None, False),
            (4, "a", b"x" * 50, False),
            (4, "a", b"x" * 49, False),
        ],
    )


def test_large_members_are_fully_extracted(spark):
    sizes = {"first": 40 << 20, "second": 41 << 20, "third": 1}
    content = make_zip(*((name, bytes(size)) for name, size in sizes.items()))
    members = archive_extract(create_df(spark, "content binary", (content,)))
    assert_rows(
        members.groupBy("member").agg(F.sum(F.length("content"))).dropna(),
        sizes.items(),
    )
    expected = [
        (name, size, hashlib.md5(bytes(size)).hexdigest())
        for name, size in sizes.items()
    ]
    assert_rows(fingerprint_members(members), expected)


def test_csv_records_and_numbering_are_independent_of_chunk_size(spark):
    # Generate synthetic CSV text from random tokens.
    rng = random.Random(2)
    tokens = ['"', '""', ",", "\n", "\n", "\r\n", "\r", "é", "x"]
    texts = [
        '\ufeff\r\n"a",b\r\n1,"two\nlines"\r\n\r\n2,"""x"""\n3,"open\n4,end',
        "",
        "a,b",
    ]
    texts += ["a,b\n" + "".join(rng.choices(tokens, k=40)) for _ in range(300)]
    files = create_df(
        spark, "no int, content binary", *enumerate(text.encode() for text in texts)
    )
    archives = create_df(
        spark, "no int, content binary", *enumerate(make_zip(("t", t)) for t in texts)
    )
    expected = (
        parse_csv_records(files, ["a", "b"])
        .select("no", "record_no", "a", "b")
        .collect()
    )
    assert [record.b for record in expected[:3]] == ["two\nlines", '"x"', "open\n4,end"]
    for chunk_bytes in (1, 7):
        records = parse_csv_records(
            archive_csv_parts(archives, ["t"], chunk_bytes), ["a", "b"]
        )
        assert_rows(
            records.selectExpr("no", "records_before + record_no", "a", "b"), expected
        )


def test_route_summary_falls_back_only_when_latest_version_is_unreadable(
    spark, monkeypatch
):
    def routes_zip(route_id):
        return make_zip(("routes.txt", f"route_id\n{route_id}"))

    def spy_csv_parts(archives, members):
        opened_versions.update(archives.select("feed_id", "feed_version").collect())
        return archive_csv_parts(archives, members)

    opened_versions = set()
    monkeypatch.setattr(timetables, "archive_csv_parts", spy_csv_parts)
    archives = {
        (1, 1): routes_zip("a"),
        (1, 2): routes_zip("b"),
        (2, 1): routes_zip("c"),
        (2, 2): b"<html>",
    }
    summary = timetables.summarize_routes(make_feed_servers(spark, archives).archives)
    assert_rows(
        summary.select("feed_id", "feed_version", "route_id"),
        [(1, 2, "b"), (2, 1, "c")],
    )
    assert opened_versions == {(1, 2), (2, 1), (2, 2)}


def test_http_errors_and_missing_responses_are_reported(spark, root):
    rows = [
        (1, version, status, make_zip(("a", "b")))
        for version, status in enumerate([200, 503, None])
    ]
    responses = create_df(
        spark, make_feed_servers(spark, {}).archives.schema.toDDL(), *rows
    )
    members, unreadable = feed_downloads.extract_responses(responses, root)
    assert_rows(members.select("feed_version"), [(0,)])
    assert_rows(unreadable.select("error"), [("HTTP status 503",), ("no answer",)])


def test_relanding_overwrites_only_the_matching_version(spark, root):
    zone = LandingZone(spark, root)
    zone.land(
        make_feed_servers(
            spark, {(1, 999): b"a", (1, 1000): b"b", (2, 1000): b"c"}
        ).archives
    )
    zone.land(
        fail_first_task_attempt(
            make_feed_servers(spark, {(1, 1000): b"d", (2, 1000): b""}).archives
        )
    )
    assert read_stored_archives(root) == {
        "gtfs/feed_id=1/feed_version=999/feed.zip": b"a",
        "gtfs/feed_id=1/feed_version=1000/feed.zip": b"d",
        "gtfs/feed_id=2/feed_version=1000/feed.zip": b"c",
    }
    landed = feed_landing.landed_versions(LandingZone(spark, root))
    assert_rows(landed, [(1, 999, False), (1, 1000, True), (2, 1000, True)])


def test_backfill_resumes_after_interruption_and_skips_landed_versions(spark, root):
    servers = make_feed_servers(
        spark, {(1, 3): b"a", (1, 4): b"b", (1, 6): b"c"}, latest={1: 6}
    )

    def backfill():
        requests = feed_landing.feed_backfill(
            servers, LandingZone(spark, root), n_versions=3
        )
        return requests.select("feed_version", "event")

    with stop_before("_journal"):
        backfill()
    assert LandingZone(spark, root).versions().isEmpty()
    assert_rows(backfill(), [(4, "loaded"), (5, "failed"), (6, "loaded")])
    assert_rows(backfill(), [(5, "failed")])


def test_incremental_load_logs_decisions(spark, root, caplog):
    servers = make_feed_servers(spark, {(1, 7): b"a"}, latest={1: 7, 2: 9})
    with caplog.at_level(logging.INFO, "quayside.plans"):
        for _ in range(2):
            decisions = feed_landing.feed_incremental_load(
                servers, LandingZone(spark, root)
            )
    assert_rows(
        decisions, [(2, 1, 7, 7, "already_ingested", 1), (2, 2, 9, None, "failed", 0)]
    )
    first, second = (
        text for name, _, text in caplog.record_tuples if "feed_landing" in name
    )
    assert "'loaded': 1" in first and "'already_ingested': 1" in second


def test_retention_keeps_highest_versions_and_lists_unused_files(spark, root):
    zone = LandingZone(spark, root)
    zone.land(
        make_feed_servers(
            spark, dict.fromkeys([(1, 99), (1, 100), (1, 1000), (2, 5)], b"a")
        ).archives
    )
    assert_rows(
        feed_landing.apply_retention(zone, keep=2).select("feed_version"), [(99,)]
    )
    assert feed_landing.apply_retention(zone, keep=2).isEmpty()
    assert_rows(
        zone.archives().select("feed_version", "batch_no"),
        [(100, 1), (1000, 1), (5, 1)],
    )
    assert_rows(
        zone.unused_paths(), [(f"{root}/gtfs/feed_id=1/feed_version=99/feed.zip",)]
    )


def test_audit_detects_drift_between_storage_and_journal(spark, root):
    zone = LandingZone(spark, root)
    zone.land(
        make_feed_servers(spark, {(1, version): b"ab" for version in range(5)}).archives
    )
    feed_landing.apply_retention(zone, keep=3)
    files = sorted(Path(root).rglob("feed.zip"))
    files[0].unlink()
    files[2].unlink()
    files[3].write_bytes(b"a")
    write_bare_file(root, 5, b"a")
    expected = enumerate(
        ["expired", "unused", "missing", "wrong_size", "ok", "unrecorded"]
    )
    assert_rows(zone.audit().select("feed_version", "verdict"), expected)


def test_retention_deletes_only_archives_landed_by_the_current_run(spark, root):
    LandingZone(spark, root).land(
        make_feed_servers(spark, {(1, 1): b"earlier run"}).archives
    )
    zone = LandingZone(spark, root)
    zone.land(make_feed_servers(spark, {(1, 2): b"own", (1, 3): b"kept"}).archives)
    Path(root, "gtfs/feed_id=1/feed_version=2/other.zip").write_bytes(b"foreign")
    feed_landing.apply_retention(zone, keep=1, delete_files=True)
    assert set(read_stored_archives(root).values()) == {
        b"earlier run",
        b"foreign",
        b"kept",
    }


def test_repair_adopts_valid_files_and_refetches_missing_or_corrupt_files(spark, root):
    archives = {(1, version): make_zip(("a", str(version))) for version in range(6)}
    LandingZone(spark, root).land(
        make_feed_servers(spark, archives).archives.filter("feed_version < 4")
    )
    intact, missing, modified, unrecoverable = sorted(Path(root).rglob("feed.zip"))
    missing.unlink()
    unrecoverable.unlink()
    modified.write_bytes(archives[1, 0])
    adopted = write_bare_file(root, 4, archives[1, 4])
    write_bare_file(root, 5, archives[1, 5][:40])
    del archives[1, 3]
    original_inodes = [file.stat().st_ino for file in (intact, adopted)]

    def repair():
        return feed_landing.repair_zone(
            make_feed_servers(spark, archives), LandingZone(spark, root)
        )

    actions = ["kept", "restored", "replaced", "failed", "adopted", "replaced"]
    assert_rows(repair().drop("feed_id"), enumerate(actions))
    assert_rows(repair(), [(*key, "kept") for key in archives])
    assert sorted(read_stored_archives(root).values()) == sorted(archives.values())
    assert [file.stat().st_ino for file in (intact, adopted)] == original_inodes


def test_latest_version_fully_replaces_previous_download(spark, root):
    newer_zip = make_zip(("../../b", "2"))
    archives = {(1, 1): make_zip(("a", "1")), (1, 2): newer_zip, (2, 1): b"<html>"}
    for version in (1, 2):
        servers = make_feed_servers(spark, archives, latest={1: version, 2: 1})
        members, unreadable = feed_downloads.unzip_latest(
            feed_downloads.download_latest(servers, root), root
        )
    assert_rows(members.select("feed_id", "member", "content"), [(1, "../../b", b"2")])
    assert_rows(unreadable.select("feed_id"), [(2,)])
    assert read_stored_archives(root)["destination/archives/1/latest.zip"] == newer_zip


def test_reloading_a_version_replaces_its_rows(spark, root):
    def stop_times_zip(*trip_ids):
        return make_zip(("stop_times.txt", "\n".join(["trip_id", *trip_ids])))

    first_batch = {
        (1, 1): stop_times_zip("a", "b"),
        (1, 2): stop_times_zip("c"),
        (1, 3): stop_times_zip("d"),
    }
    second_batch = {(1, 1): stop_times_zip("e"), (1, 2): make_zip(), (1, 3): b"<html>"}
    for archives in (first_batch, second_batch):
        zone = LandingZone(spark, root)
        zone.land(make_feed_servers(spark, archives).archives)
        table = timetables.load_stop_times(zone.archives(), root)
    assert_rows(table.read().select("feed_version", "trip_id"), [(1, "e"), (3, "d")])
    assert_rows(
        spark.read.parquet(f"{root}/reports/unreadable_archives").drop("error"),
        [(1, 3)],
    )


def test_feeds_are_fetched_through_urllib(spark, tmp_path, root):
    for path, content in {
        POINTER_PATH: b"\xef\xbb\xbf012\r\n",
        ARCHIVE_TEMPLATE.format(version=12): b"a",
    }.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)
    feed_directory = create_df(
        spark,
        "feed_id bigint, base_url string",
        (1, f"{tmp_path.as_uri()}/"),
        (2, "junk"),
    )
    servers = HttpFeeds(feed_directory, RequestPolicy(backoff_seconds=0))
    requests = feed_landing.feed_backfill(
        servers, LandingZone(spark, root), n_versions=2
    )
    assert_rows(
        requests.select("feed_version", "event"), [(11, "failed"), (12, "loaded")]
    )


def test_transport_returns_error_statuses_and_raises_on_timeout_or_truncated_body(
    monkeypatch,
):
    def get(status, body, timeout=60):
        raw = b"HTTP/1.1 %d X\r\nContent-Length: 3\r\nRetry-After: 7\r\n\r\n%b" % (
            status,
            body,
        )
        response = HTTPResponse(SimpleNamespace(makefile=lambda mode: io.BytesIO(raw)))
        response.begin()
        monkeypatch.setattr(
            urllib.request.HTTPHandler, "http_open", lambda *request: response
        )
        return urllib_transport("http://a.invalid/", {}, timeout)

    assert get(200, b"abc") == (200, b"abc", None)
    assert get(503, b"abc") == (503, b"", "7")
    with pytest.raises(IncompleteRead):
        get(200, b"ab")
    with pytest.raises(TimeoutError):
        get(200, b"abc", timeout=0)


def test_only_transient_failures_are_retried_up_to_max_attempts(spark):
    status_sequences = {
        "flaky": [None, 503, 200],
        "down": [503] * 9,
        "silent": [None] * 9,
        "gone": [404, 200],
    }

    def transport(url, headers, timeout):
        status = status_sequences[url.rpartition("/")[2]].pop(0)
        if status is None:
            raise TimeoutError(timeout)
        return status, headers["Accept"].encode()

    policy = RequestPolicy(
        2.5, backoff_seconds=0.01, headers={"Accept": "x"}, transport=transport
    )
    requests = create_df(
        spark,
        "name string, url string",
        *((n, f"http://a.invalid/{n}") for n in status_sequences),
    )
    assert_rows(
        fetch_urls(requests, policy),
        [
            ("flaky", 200, b"x", 3, None),
            ("down", 503, b"x", 3, None),
            ("silent", None, None, 3, "TimeoutError(2.5)"),
            ("gone", 404, b"x", 1, None),
        ],
    )


def test_retry_after_is_honored_up_to_the_configured_limit(spark):
    request_times = []

    def transport(url, headers, timeout):
        request_times.append(time.monotonic())
        return 429, str(request_times[-1] - request_times[0]).encode(), "3600"

    limits = {"max_attempts": 2, "backoff_seconds": 0, "max_retry_after_seconds": 0.5}
    requests = create_df(spark, "url string", ("http://a.invalid/",))
    response = fetch_urls(
        requests, RequestPolicy(transport=transport, **limits)
    ).first()
    assert 0.5 <= float(response.content) < 60


def test_request_policy_rejects_zero_max_attempts():
    with pytest.raises(ValueError, match="max_attempts"):
        RequestPolicy(max_attempts=0)


def time_requests(spark, urls, **limits):
    """Return the start time, end time and worker process ID of each request."""

    def transport(url, headers, timeout):
        start = time.time()
        time.sleep(0.1)
        return 200, f"{start} {time.time()} {os.getpid()}".encode()

    requests = create_df(spark, "url string", *zip(urls))
    responses = fetch_urls(requests, RequestPolicy(transport=transport, **limits))
    # Re-evaluating the DataFrame must not resend the requests.
    assert_rows(responses, responses)
    return [
        tuple(map(float, response.content.split())) for response in responses.collect()
    ]


def get_peak_concurrency(spans):
    return max(
        sum(start <= timestamp < end for start, end, _ in spans)
        for timestamp, _, _ in spans
    )


@pytest.mark.parametrize(("rate", "least_seconds"), [(None, 1.2), (10, 2.2)])
def test_per_server_limits_are_enforced_across_tasks(spark, rate, least_seconds):
    urls = [f"http://a.invalid/{n}" for n in range(24)]
    spans = time_requests(
        spark, urls, connections_per_server=2, requests_per_second=rate
    )
    assert get_peak_concurrency(spans) <= 2
    assert max(spans)[1] - min(spans)[0] >= least_seconds


def test_single_task_fetches_from_multiple_servers_concurrently(spark):
    cores = spark.sparkContext.defaultParallelism
    spans = time_requests(spark, [f"http://{n}.invalid/" for n in range(20 * cores)])
    assert get_peak_concurrency([span for span in spans if span[2] == spans[0][2]]) > 1
