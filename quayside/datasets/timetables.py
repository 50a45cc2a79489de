"""Load and validate the CSV members of GTFS transit feed archives.

``responses`` has the columns ``feed_id``, ``feed_version``, ``http_status`` and ``content``. An
archive is readable if its HTTP status is 200 and every entry extracts with a valid checksum. IDs
are strings scoped to a single feed and version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import first_match
from quayside.functions.text import cast_if_matches
from quayside.functions.times import service_seconds
from quayside.operators.changes import classify_changes
from quayside.operators.groups import (
    collapse_consecutive_runs,
    latest_per_key,
    with_row_numbers,
)
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize, run_concurrently, staged
from quayside.sinks.exports import parquet_export, write_report
from quayside.sinks.merge import replace_keys
from quayside.sinks.table import StoredTable
from quayside.sources.archives import archive_csv_parts, list_archive_entries
from quayside.sources.delimited import parse_csv_records
from quayside.sources.feeds import VERSION_KEY, is_successful_response, unpack_responses

# GTFS tables and their columns. Each is read from the archive member <table>.txt.
TABLES = {
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone"],
    "calendar": [
        "service_id",
        *("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"),
        "start_date",
        "end_date",
    ],
    "routes": ["route_id", "route_short_name", "route_long_name", "route_type"],
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "trips": ["route_id", "service_id", "trip_id", "direction_id"],
    "stop_times": [
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
    ],
}

# Foreign key column -> (referencing table, referenced table).
FOREIGN_KEYS = {
    "trip_id": ("stop_times", "trips"),
    "stop_id": ("stop_times", "stops"),
    "route_id": ("trips", "routes"),
    "service_id": ("trips", "calendar"),
}


def load_tables(responses: DataFrame, root: str) -> dict[str, StoredTable]:
    """Load the six GTFS tables from all readable archives, keeping their values as strings.

    Reloading a version replaces its rows. Unreadable archives are reported under ``reports/``.
    """
    builders = {
        table: partial(_records, table=table, numbered=False) for table in TABLES
    }
    return _load(responses, list(TABLES), builders, root)


def load_stop_times(responses: DataFrame, root: str) -> StoredTable:
    """Load typed stop times like `load_tables`. Invalid values become null; no rows are dropped."""

    def build_typed_stop_times(members: DataFrame) -> DataFrame:
        return _records(members, "stop_times").select(
            *VERSION_KEY,
            "record_no",
            "trip_id",
            "stop_id",
            cast_if_matches(F.col("stop_sequence"), "[0-9]{1,9}", "int").alias(
                "stop_sequence"
            ),
            service_seconds(F.col("arrival_time")).alias("arrival_seconds"),
            service_seconds(F.col("departure_time")).alias("departure_seconds"),
        )

    return _load(
        responses, ["stop_times"], {"stop_times_typed": build_typed_stop_times}, root
    )["stop_times_typed"]


def validate_archives(responses: DataFrame) -> DataFrame:
    """Return a ``verdict`` per response, plus ``n_members`` and ``unpacked_bytes`` if readable."""
    content = F.when(is_successful_response(), F.col("content")).alias("content")
    archives = list_archive_entries(
        responses.select(
            *VERSION_KEY, is_successful_response().alias("served"), content
        )
    )
    members = F.map_filter("entries", lambda name, _: ~name.endswith("/"))
    non_empty_names = F.map_keys(
        F.map_filter("entries", lambda _, entry: entry["n_bytes"] > 0)
    )
    has_unsafe_path = F.exists(
        F.map_keys("entries"), lambda name: name.rlike(r"\A/|(\A|/)\.\.(/|\z)")
    )
    verdict = first_match(
        [
            ("not_served", ~F.col("served")),
            ("unreadable", F.col("error").isNotNull()),
            ("unsafe_name", has_unsafe_path),
            (
                "incomplete",
                F.size(F.array_except(F.lit(_member_names(TABLES)), non_empty_names))
                > 0,
            ),
        ],
        "ok",
    )
    zero = F.lit(0).cast("bigint")
    return archives.select(
        *VERSION_KEY,
        verdict.alias("verdict"),
        F.array_size(F.map_keys(members)).cast("bigint").alias("n_members"),
        F.aggregate(
            F.map_values(members), zero, lambda acc, entry: acc + entry["n_bytes"]
        ).alias("unpacked_bytes"),
    )


def diff_archive_members(responses: DataFrame) -> DataFrame:
    """Return the members added, removed or changed since the feed's previous readable version."""
    members = F.map_filter("entries", lambda name, _: ~name.endswith("/")).alias(
        "members"
    )
    readable_archives = list_archive_entries(
        _filter_successful_responses(responses)
    ).filter("error IS NULL")
    digests = materialize(readable_archives.select(*VERSION_KEY, members))
    versions = with_row_numbers(digests, ["feed_id"], "feed_version")
    previous_versions = versions.select(
        "feed_id",
        (F.col("position") + 1).alias("position"),
        F.col("feed_version").alias("previous_version"),
        F.col("members").alias("previous_members"),
    )
    zipped_members = F.map_zip_with(
        "previous_members",
        "members",
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    member_pairs = (
        versions.join(previous_versions, ["feed_id", "position"])
        .select(
            *VERSION_KEY,
            F.explode(zipped_members).alias("member", "sides"),
            "previous_version",
        )
        .select("*", "sides.*")
    )
    return classify_changes(member_pairs).select(
        *VERSION_KEY, "member", "previous_version", "change"
    )


def stop_history(responses: DataFrame, folder: str) -> DataFrame:
    """Write SCD Type 2 history: one row per run of consecutive snapshots with a stop unchanged.

    A feed's snapshots are its readable versions that contain at least one stop. Each snapshot is
    deduplicated by ``stop_id``, keeping the last record.
    """
    stop_id, *attribute_columns = TABLES["stops"]
    stop_records = _records(_extract_members(responses, ["stops"]), "stops").dropna(
        subset=stop_id
    )
    with staged(stop_records) as records:
        versions = records.select(*VERSION_KEY).distinct()
        snapshots = with_row_numbers(versions, ["feed_id"], "feed_version")
        snapshot_records = records.join(snapshots, VERSION_KEY)
        stops = latest_per_key(
            snapshot_records, [*VERSION_KEY, stop_id], ["record_no"]
        ).drop("record_no")
        history = collapse_consecutive_runs(
            stops, ["feed_id", stop_id, *attribute_columns], "position"
        ).select(
            "feed_id",
            stop_id,
            F.col("first.feed_version").alias("first_version"),
            F.col("last.feed_version").alias("last_version"),
            *attribute_columns,
            (F.col("last.position") == F.col("last.n_positions")).alias("is_current"),
        )
        return parquet_export(history, folder)


def audit_foreign_keys(responses: DataFrame) -> DataFrame:
    """Count orphaned records and distinct missing IDs per version and ``id_column``.

    Foreign keys and the keys they reference share one aggregation, so archives are extracted once
    and stop times are pre-aggregated by ID before the shuffle.
    """
    tables = sorted(
        {table for table_pair in FOREIGN_KEYS.values() for table in table_pair}
    )
    members = _extract_members(responses, tables).dropna(subset="member").drop("error")
    key_occurrences = [
        F.when(
            F.col("member").isin(_member_names(table_pair)),
            F.struct(
                F.lit(id_column).alias("id_column"),
                F.col(id_column).alias("id"),
                (F.col("member") == f"{table_pair[0]}.txt").alias("is_use"),
            ),
        )
        for id_column, table_pair in FOREIGN_KEYS.items()
    ]
    return (
        parse_csv_records(members, list(FOREIGN_KEYS))
        .select(*VERSION_KEY, F.inline(F.array(*key_occurrences)))
        .dropna(subset="id")
        .groupBy(*VERSION_KEY, "id_column", "id")
        .agg(F.count("*").alias("n_records"), F.bool_and("is_use").alias("only_used"))
        .filter("only_used")
        .groupBy(*VERSION_KEY, "id_column")
        .agg(F.sum("n_records").alias("n_records"), F.count("*").alias("n_ids"))
    )


def summarize_routes(responses: DataFrame) -> DataFrame:
    """Summarize trips, stops and service hours per route in each feed's latest readable version."""
    members = _extract_latest_members(responses, ["routes", "trips", "stop_times"])
    routes = (
        _records(members, "routes").select(*VERSION_KEY, "route_id").dropna().distinct()
    )
    trips = (
        _records(members, "trips")
        .select("feed_id", "route_id", "trip_id")
        .dropna()
        .distinct()
    )
    trip_stops = (
        _records(members, "stop_times")
        .groupBy("feed_id", "trip_id", "stop_id")
        .agg(
            F.min(service_seconds(F.col("departure_time"))).alias("departure"),
            F.max(service_seconds(F.col("arrival_time"))).alias("arrival"),
        )
    )
    route_key = ["feed_id", "route_id"]
    stops_by_route = trip_stops.join(trips, ["feed_id", "trip_id"]).groupBy(*route_key)
    route_stats = stops_by_route.agg(
        F.count_distinct("stop_id").alias("n_stops"),
        F.min("departure").alias("first_departure"),
        F.max("arrival").alias("last_arrival"),
    )
    return (
        routes.join(
            trips.groupBy(*route_key).agg(F.count("*").alias("n_trips")),
            route_key,
            "left",
        )
        .join(route_stats, route_key, "left")
        .fillna(0, ["n_trips", "n_stops"])
    )


def _extract_latest_members(responses: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Extract each feed's highest version, falling back to older ones only if it is unreadable."""

    def extract_latest(versions: DataFrame) -> DataFrame:
        latest_versions = versions.groupBy("feed_id").agg(
            F.max("feed_version").alias("feed_version")
        )
        latest_responses = lookup_join(
            responses, latest_versions, VERSION_KEY, "feed_version", "left_semi"
        )
        return materialize(_extract_members(latest_responses, tables))

    latest_members = extract_latest(responses.filter(F.col("http_status") == 200))
    failed_feeds = latest_members.dropna(subset="error").select("feed_id")
    if failed_feeds.isEmpty():
        return latest_members
    fallback_responses = lookup_join(
        responses, failed_feeds, ["feed_id"], "feed_version", "left_semi"
    )
    return latest_members.union(
        extract_latest(_extract_members(fallback_responses, []).filter("error IS NULL"))
    )


def _load(
    responses: DataFrame,
    source_tables: Sequence[str],
    builders: Mapping[str, Callable[[DataFrame], DataFrame]],
    root: str,
) -> dict[str, StoredTable]:
    spark = responses.sparkSession
    with staged(
        _extract_members(responses, source_tables), partition_by=["member"]
    ) as members:
        archives = members.filter("member IS NULL").select(*VERSION_KEY, "error")
        write_report(archives.dropna(subset="error"), root, "unreadable_archives")
        readable_versions = archives.filter("error IS NULL").drop("error")

        def load_table(name: str) -> StoredTable:
            table = StoredTable(spark, f"{root}/destination/timetables/{name}")
            replace_keys(table, readable_versions, builders[name](members))
            return table

        return dict(zip(builders, run_concurrently(spark, load_table, builders)))


def _filter_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("http_status") == 200).select(*VERSION_KEY, "content")


def _member_names(tables: Sequence[str]) -> list[str]:
    return [f"{table}.txt" for table in tables]


def _extract_members(responses: DataFrame, tables: Sequence[str]) -> DataFrame:
    return unpack_responses(
        responses, partial(archive_csv_parts, members=_member_names(tables))
    )


def _records(members: DataFrame, table: str, numbered: bool = True) -> DataFrame:
    parts = members.filter(F.col("member") == f"{table}.txt").drop("member", "error")
    record_no = (F.col("records_before") + F.col("record_no")).alias("record_no")
    record_no_columns = [record_no] if numbered else []
    return parse_csv_records(parts, TABLES[table]).select(
        *VERSION_KEY, *record_no_columns, *TABLES[table]
    )
