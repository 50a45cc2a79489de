"""Queries that validate feed archives and load the timetables they contain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets import timetables
from quayside.functions.columns import total
from quayside.queries.inputs import read_feed_responses
from quayside.runtime import scratch_folder
from quayside.sources.feeds import VERSION_KEY


def feed_archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archive for corruption, unsafe member names and missing members."""
    return timetables.validate_archives(read_feed_responses(spark, data_dir))


def feed_member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archive members that changed between consecutive versions and need reloading."""
    return timetables.diff_archive_members(read_feed_responses(spark, data_dir))


def feed_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six timetable tables and count rows and nulls per table and feed version."""
    root = scratch_folder(spark, "timetables")
    tables = timetables.load_tables(read_feed_responses(spark, data_dir), root)
    null_count_dfs = [
        table.read().select(
            *VERSION_KEY,
            F.lit(name).alias("table_name"),
            total(
                [F.isnull(column).cast("int") for column in timetables.TABLES[name]]
            ).alias("n"),
        )
        for name, table in tables.items()
    ]
    return (
        reduce(DataFrame.union, null_count_dfs)
        .groupBy(*VERSION_KEY, "table_name")
        .agg(F.count("*").alias("n_rows"), F.sum("n").alias("n_nulls"))
    )


def feed_stop_times_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stop times of all feed versions into one typed table."""
    root = scratch_folder(spark, "stop-times")
    return timetables.load_stop_times(read_feed_responses(spark, data_dir), root).read()


def feed_stop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version ranges over which each stop was unchanged."""
    path = f"{scratch_folder(spark, 'stops')}/stop_history"
    return timetables.stop_history(read_feed_responses(spark, data_dir), path)


def feed_undefined_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching record in the same feed version."""
    return timetables.audit_foreign_keys(read_feed_responses(spark, data_dir))


def feed_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per route in each feed's latest valid version."""
    return timetables.summarize_routes(read_feed_responses(spark, data_dir))
