"""Load and maintain a landing zone. Versions already in the zone are never requested again."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from quayside.functions.columns import first_match
from quayside.operators.groups import explode_range, with_group_totals
from quayside.runtime import materialize, parallelism
from quayside.sinks.table import StoredTable
from quayside.sinks.zone import LandingZone, archive_path
from quayside.sources.archives import list_archive_entries
from quayside.sources.feeds import VERSION_KEY, FeedServers
from quayside.storage.blobs import read_files

log = logging.getLogger(__name__)


def land_missing(
    servers: FeedServers, zone: LandingZone, versions: DataFrame
) -> DataFrame:
    """Fetch and land any of ``versions`` that are missing from the zone.

    Returns one row per request, with ``event`` set to ``loaded`` or ``failed``.
    """
    missing = versions.select(*VERSION_KEY).join(
        zone.versions(), VERSION_KEY, "left_anti"
    )
    return zone.land(servers.fetch(materialize(missing)))


def feed_backfill(
    servers: FeedServers, zone: LandingZone, n_versions: int = 10
) -> DataFrame:
    """Run the initial load by backfilling each feed's latest ``n_versions`` version numbers."""
    if n_versions < 1:
        raise ValueError("n_versions must be at least 1")
    latest = F.col("feed_version")
    recent = F.explode(F.sequence(latest - (n_versions - 1), latest))
    return land_missing(
        servers, zone, servers.latest_versions().withColumn("feed_version", recent)
    )


def feed_incremental_load(servers: FeedServers, zone: LandingZone) -> DataFrame:
    """Land each feed's latest version if it is missing. Use `fill_gaps` to backfill gaps.

    Returns this run's decisions, one per feed, and appends them to the zone's ``_decisions``
    table. ``action`` is ``already_ingested``, ``loaded`` or ``failed``.
    """
    version = F.col("feed_version")
    latest = F.col("latest_available")
    latest_versions = servers.latest_versions().withColumnRenamed(
        "feed_version", "latest_available"
    )
    feeds = materialize(
        latest_versions.join(zone.versions(), "feed_id", "left")
        .groupBy("feed_id", "latest_available")
        .agg(
            F.max(version).alias("latest_landed"),
            F.count(version).alias("n_before"),
            F.bool_or(version.eqNullSafe(latest)).alias("is_held"),
        )
    )
    to_fetch = feeds.filter(~F.col("is_held")).select(
        "feed_id", latest.alias("feed_version")
    )
    load_events = zone.land(servers.fetch(to_fetch)).select("feed_id", "event")

    history = StoredTable(zone.spark, f"{zone.path}/_decisions")
    run_no = history.load_no + 1
    action = F.coalesce("event", F.lit("already_ingested"))
    decisions = feeds.join(load_events, "feed_id", "left").select(
        F.lit(run_no).alias("run_no"),
        "feed_id",
        "latest_available",
        "latest_landed",
        action.alias("action"),
        (F.col("n_before") + (action == "loaded").cast("int")).alias("n_landed"),
    )
    observation = Observation()
    actions = ("already_ingested", "loaded", "failed")
    counts = [F.count_if(F.col("action") == name).alias(name) for name in actions]
    history.append(decisions.observe(observation, *counts))
    log.info("latest feed versions in run %d: %s", run_no, observation.get)
    return history.read().filter(F.col("run_no") == run_no)


def fill_gaps(servers: FeedServers, zone: LandingZone) -> DataFrame:
    """Backfill missing versions between each feed's minimum and maximum landed version."""
    ranges = (
        zone.versions()
        .groupBy("feed_id")
        .agg(F.min("feed_version").alias("first"), F.max("feed_version").alias("last"))
    )
    return land_missing(
        servers, zone, explode_range(ranges, "first", "last", "feed_version")
    )


def apply_retention(
    zone: LandingZone, keep: int = 10, delete_files: bool = False
) -> DataFrame:
    """Remove all but each feed's latest ``keep`` versions and return the removed versions.

    Spark limits a top-k window to k rows per task before the shuffle, so a feed with many versions
    does not cause a straggler task. See `LandingZone.remove` for ``delete_files``.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    landed = zone.versions().select(*VERSION_KEY)
    rank = F.row_number().over(
        Window.partitionBy("feed_id").orderBy(F.desc("feed_version"))
    )
    retained = landed.withColumn("rank", rank).filter(F.col("rank") <= keep)
    return zone.remove(landed.join(retained, VERSION_KEY, "left_anti"), delete_files)


def repair_zone(servers: FeedServers, zone: LandingZone) -> DataFrame:
    """Reconcile the journal with the stored files and return each version's ``action``.

    A file that matches its journal entry is ``kept``, and a valid but untracked ZIP is
    ``adopted``; neither is downloaded or rewritten. A missing file is ``restored`` and any other
    file is ``replaced``. If that download has ``failed``, the version is removed from the zone so
    that later loads retry it. Intentionally removed versions are skipped.
    """
    recorded = F.col("recorded")
    versions = zone.inventory().filter(~recorded.event.eqNullSafe("removed"))
    with_paths = versions.withColumn(
        "path", F.when(F.col("n_bytes").isNotNull(), archive_path())
    )
    files = read_files(
        with_paths.repartition(parallelism(zone.spark)), zone.path
    ).withColumns(
        {
            "digest": F.md5("content"),
            "content": F.when(recorded.isNull(), F.col("content")),
        }
    )
    is_intact = F.coalesce(
        recorded.digest == F.col("digest"), recorded.n_bytes == F.col("n_bytes")
    )
    action_rules = [
        ("restored", F.col("n_bytes").isNull()),
        ("adopted", recorded.isNull() & F.col("error").isNull()),
        ("kept", is_intact),
    ]
    action = first_match(action_rules, "replaced").alias("action")
    checked = list_archive_entries(files)
    repair_plan = materialize(checked.select(*VERSION_KEY, "n_bytes", "digest", action))

    zone.adopt(repair_plan.filter(F.col("action") == "adopted"))
    to_fetch = repair_plan.filter(F.col("action").isin("restored", "replaced")).select(
        *VERSION_KEY
    )
    failed = zone.land(servers.fetch(to_fetch)).filter(F.col("event") == "failed")
    if not failed.isEmpty():
        zone.remove(failed)
    outcomes = repair_plan.join(
        failed.select(*VERSION_KEY, "event"), VERSION_KEY, "left"
    )
    return outcomes.select(*VERSION_KEY, F.coalesce("event", "action").alias("action"))


def landed_versions(zone: LandingZone) -> DataFrame:
    """Return the landed versions, flagging each feed's highest with ``is_latest``."""
    landed = zone.versions().select(*VERSION_KEY)
    latest = (F.max, F.col("feed_version"))
    return with_group_totals(landed, ["feed_id"], "feed_version", latest=latest).select(
        *VERSION_KEY, (F.col("feed_version") == F.col("latest")).alias("is_latest")
    )


def pending_versions(available: DataFrame, landed: DataFrame) -> DataFrame:
    """Return available versions not yet landed. ``is_gap`` flags those below a landed version."""
    flagged = (
        available.select(*VERSION_KEY, F.lit(False).alias("held"))
        .union(landed.select(*VERSION_KEY, F.lit(True)))
        .groupBy(*VERSION_KEY)
        .agg(F.max("held").alias("held"))
    )
    latest = (F.max, F.when(F.col("held"), F.col("feed_version")))
    is_gap = (F.col("feed_version") < F.col("latest")).eqNullSafe(True)
    return (
        with_group_totals(flagged, ["feed_id"], "feed_version", latest=latest)
        .filter(~F.col("held"))
        .select(*VERSION_KEY, is_gap.alias("is_gap"))
    )
