"""Export full database tables as CSV, selected by a config or the database catalog."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import Config, open_database, read_config
from quayside.functions.columns import column
from quayside.operators.profile import compute_table_stats
from quayside.runtime import create_local_df, run_concurrently
from quayside.sinks.exports import csv_export
from quayside.sources.database import Database, db_table_scan
from quayside.storage.paths import sanitize_path_segment

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = (
    "table_name string, status string, output string, column_names array<string>,"
    " n_rows bigint, n_nulls bigint, n_chars bigint"
)


def ingest_by_config(
    spark: SparkSession,
    config: Config,
    root: str,
    run_date: date,
    variables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export the tables listed in ``source.table`` from the config's ``source.database``."""
    source = read_config(config, variables)["source"]
    database = open_database(spark, source["database"])
    folder = "destination/config_driven"
    return export_tables(
        database, source["table"], root, folder, run_date, source.get("schema")
    )


def ingest_by_catalog(
    database: Database, root: str, run_date: date, schema: str | None = None
) -> DataFrame:
    """Export every table listed in the database catalog."""
    folder = "destination/metadata_driven"
    return export_tables(
        database, database.catalog(schema), root, folder, run_date, schema
    )


def export_tables(
    database: Database,
    tables: Sequence[str],
    root: str,
    folder: str,
    run_date: date,
    schema: str | None = None,
) -> DataFrame:
    """Export each table to ``<folder>/<date>__<table>.csv`` under ``root``; return a manifest.

    Manifest counts are computed from the written files. Tables not found in the database are
    reported as ``missing``. A rerun overwrites only the exports for that date.
    """

    def export_table(table: str) -> tuple:
        if not database.has_table(table, schema):
            log.warning("the source has no table %s", table)
            return table, "missing", None, None, None, None, None
        output = f"{folder}/{run_date.isoformat()}__{sanitize_path_segment(table)}.csv"
        exported = csv_export(
            db_table_scan(database, table, schema), f"{root}/{output}"
        )
        return (
            table,
            "exported",
            output,
            exported.columns,
            *compute_table_stats(exported).first(),
        )

    spark = database.spark
    return create_local_df(
        spark,
        run_concurrently(spark, export_table, dict.fromkeys(tables)),
        _MANIFEST_SCHEMA,
    )


def export_snapshot(
    database: Database, keys: Mapping[str, str], root: str
) -> DataFrame:
    """Export related tables from a consistent snapshot while the database accepts writes.

    All tables and their readers share one snapshot; sources without snapshot support are
    rejected. ``keys`` maps each table to its integer key column. The manifest lists each
    ``output`` with its ``greatest_key`` and ``n_rows``, computed from the written files.
    """
    with database.snapshot() as snapshot:

        def export_table(table: str) -> tuple:
            output = f"destination/consistent/{sanitize_path_segment(table)}.csv"
            exported = csv_export(db_table_scan(snapshot, table), f"{root}/{output}")
            return (
                table,
                output,
                *exported.agg(F.max(column(keys[table])), F.count("*")).first(),
            )

        manifest = run_concurrently(database.spark, export_table, keys)
    ddl = "table_name string, output string, greatest_key bigint, n_rows bigint"
    return create_local_df(database.spark, manifest, ddl)
