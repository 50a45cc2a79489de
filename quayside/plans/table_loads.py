"""Full, incremental and merge loads from a source table into a destination table."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import Config, Settings, open_database, read_config
from quayside.functions.columns import column, first_match, literal, total
from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.changes import compare_groups
from quayside.operators.groups import latest_per_key, semi_join
from quayside.operators.incremental import HighWaterMark, filter_new_rows
from quayside.operators.profile import row_checksum
from quayside.runtime import materialize_with_count, run_concurrently, temporary_steps
from quayside.sinks.exports import (
    RoutedOutput,
    export_with_quarantine,
    parquet_export,
    replace_partitions,
)
from quayside.sinks.jdbc import JdbcTable
from quayside.sinks.merge import replace_keys, filter_new_keys, upsert
from quayside.sinks.table import StoredTable
from quayside.sources.database import (
    Database,
    build_cursor_predicate,
    db_table_scan,
    compute_quantile_bounds,
)
from quayside.sources.jdbc import JdbcDatabase
from quayside.storage.paths import sanitize_path_segment, list_directory, escape_glob


class Destination(Protocol):
    """A table that supports atomic loads: a `StoredTable` or a `JdbcTable`."""

    @property
    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def mark(self, cursor: str) -> HighWaterMark: ...

    def advance(self, df: DataFrame, cursor: str) -> int: ...

    def replace(self, df: DataFrame) -> int: ...


class IncrementResult(NamedTuple):
    mark_before: Any
    n_written: int


class LoadReport(NamedTuple):
    table_name: str
    mark_before: Any
    n_written: int
    n_stored: int


def load_full_table(
    database: Database, table: str, destination: Destination, schema: str | None = None
) -> int:
    """Overwrite the destination with a source table, preserving the source columns and types."""
    return destination.replace(db_table_scan(database, table, schema))


def incremental_append(
    source_df: DataFrame,
    destination: Destination,
    cursor: str,
    keys: Sequence[str] = (),
) -> IncrementResult:
    """Append the source rows whose ``cursor`` exceeds the destination's high-water mark.

    A missing or empty destination gets a full load. Late-arriving rows with an older or null
    cursor are never loaded; `audit_cursor` reports how many would be missed. With ``keys``, rows
    at the high-water mark are also loaded, and rows are deduplicated by key.
    """
    return _append_after_mark(
        destination.mark(cursor), source_df, destination, cursor, keys
    )


def extract_increment(
    database: Database,
    table: str,
    cursor: str,
    destination: Destination,
    partitions: int | None = None,
    keys: Sequence[str] = (),
    schema: str | None = None,
    range_column: str | None = None,
) -> IncrementResult:
    """Like `incremental_append`, but push the high-water mark filter down to the database.

    New rows are read in parallel, split into ``partitions`` cursor ranges of roughly equal size.
    ``range_column`` stores each row's 1-based range number. Columns are cast to the destination's
    types.
    """
    high_water_mark = destination.mark(cursor)
    predicate = _source_filter(database, destination, cursor, high_water_mark, keys)
    bounds = compute_quantile_bounds(
        database, database.relation(table, schema), cursor, partitions, predicate
    )
    df = db_table_scan(database, table, schema, cursor, borders=bounds, where=predicate)
    if destination.exists:
        destination_dtypes = [
            (name, dtype)
            for name, dtype in destination.read().dtypes
            if name in df.columns
        ]
        df = df.withColumns(
            {name: column(name).cast(dtype) for name, dtype in destination_dtypes}
        )
    if range_column:
        bound_checks = (
            column(cursor) > literal(bound, df.schema[cursor].dataType)
            for bound in bounds
        )
        range_number = 1 + total(
            [
                exceeds_bound.eqNullSafe(True).cast("int")
                for exceeds_bound in bound_checks
            ]
        )
        df = df.withColumn(range_column, range_number.cast("int"))
    return _append_after_mark(high_water_mark, df, destination, cursor, keys)


def _source_filter(
    database: Database,
    destination: Destination,
    cursor: str,
    high_water_mark: HighWaterMark,
    keys: Sequence[str],
) -> str | None:
    """Build the SQL predicate that selects new rows at the source, if one applies.

    Time-zone-aware cursors rely on Spark's predicate pushdown instead, because the database could
    interpret a literal in a different time zone.
    """
    if (
        not high_water_mark.has_rows
        or (cursor, "timestamp") in destination.read().dtypes
    ):
        return None
    return build_cursor_predicate(
        database, cursor, high_water_mark.value, inclusive=bool(keys)
    )


def _append_after_mark(
    high_water_mark: HighWaterMark,
    source_df: DataFrame,
    destination: Destination,
    cursor: str,
    keys: Sequence[str],
) -> IncrementResult:
    new_rows_df = filter_new_rows(
        source_df, cursor, high_water_mark, inclusive=bool(keys)
    )
    if keys:
        if high_water_mark.has_rows:
            new_rows_df = filter_new_keys(new_rows_df, destination.read(), keys)
        new_rows_df = latest_per_key(new_rows_df, keys, [cursor])
    return IncrementResult(
        high_water_mark.value, destination.advance(new_rows_df, cursor)
    )


def incremental_upsert(
    source_df: DataFrame,
    destination: StoredTable,
    cursor: str,
    keys: Sequence[str],
    delete_condition: Column | None = None,
) -> None:
    """Upsert source rows above the destination's high-water mark, keeping the latest row per key.

    A delete can leave the high-water mark slightly behind. The rows above it are then reapplied,
    which is idempotent. The source is read once.
    """
    changes_df = filter_new_rows(source_df, cursor, destination.mark(cursor))
    n_changes = None
    with temporary_steps(source_df.sparkSession):
        if destination.exists:
            changes_df, n_changes = materialize_with_count(changes_df)
        # All changes are above the high-water mark, so no existing row can supersede them.
        upsert(
            destination,
            changes_df,
            keys,
            [cursor],
            delete_condition,
            rivals=F.lit(False),
            n_changes=n_changes,
        )


def lookback_reload(
    source_df: DataFrame, folder: str, date_column: str, start_date: date | None
) -> DataFrame:
    """Overwrite the date partitions from ``start_date`` onward to pick up late-arriving rows.

    A ``start_date`` of ``None`` reloads all partitions. Rows with a null ``date_column`` are
    dropped. Older partitions are unchanged, and a partition in the lookback window with no
    remaining source rows is emptied. Returns the full table.
    """
    spark = source_df.sparkSession
    lookback_df = source_df.filter(
        column(date_column).isNotNull()
        if start_date is None
        else column(date_column) >= F.lit(start_date)
    )
    partition_names = (
        name
        for name in list_directory(spark, folder)
        if re.fullmatch(r".*=[0-9-]{10}", name)
    )
    lookback_paths = (
        f"{folder}/{name}"
        for name in partition_names
        if name >= f"{date_column}={start_date or ''}"
    )
    files_before = {path: list_directory(spark, path) for path in lookback_paths}
    replace_partitions(lookback_df, folder, [date_column])
    for path, files in files_before.items():
        if list_directory(spark, path) == files:
            parquet_export(lookback_df.drop(date_column).limit(0), path)
    stored_df = spark.read.schema(source_df.schema).parquet(escape_glob(folder))
    return stored_df.select(*map(column, source_df.columns))


def repair_table(
    source_df: DataFrame, destination: StoredTable, group_columns: Sequence[str]
) -> DataFrame:
    """Reconcile a table with its source by reloading only the groups (e.g. days) that differ.

    Groups are compared by row count and checksum, which detects missing, updated and deleted rows.
    Returns the reloaded groups with their ``n_source`` and pre-repair ``n_stored`` row counts.
    """
    keys = {name: column(name) for name in group_columns}
    comparison_df = compare_groups(
        source_df, destination.read(), keys, row_checksum(source_df)
    )
    mismatched_df = comparison_df.filter("n_source != n_stored OR amount_missing != 0")
    report_df, n_groups = materialize_with_count(mismatched_df.drop("amount_missing"))
    if n_groups:
        stale_keys_df = report_df.select(*group_columns)
        replace_keys(destination, stale_keys_df, semi_join(source_df, stale_keys_df))
    return report_df


def load_with_validation(
    source_df: DataFrame, folder: str, rejection_rules: Sequence[tuple[str, Column]]
) -> RoutedOutput:
    """Load valid rows and quarantine the rest, keeping all source columns.

    Each row's ``outcome`` is the name of the first matching rejection rule, or ``loaded``.
    """
    validated_df = source_df.withColumn(
        "outcome", first_match(rejection_rules, "loaded")
    )
    return export_with_quarantine(validated_df, folder, F.col("outcome") != "loaded")


def load_by_config(
    spark: SparkSession,
    config: Config,
    root: str,
    cutoff: date | datetime | None = None,
    variables: Mapping[str, str] | None = None,
) -> list[LoadReport]:
    """Load each entry of the config's ``source.table`` into its own table.

    An entry requires a ``name`` and a ``mode`` (``full`` or ``incremental``). Incremental entries
    also require a ``cursor`` and accept ``keys``. Any entry may set a ``schema``, a ``split_by``
    column and a ``destination`` table. Incremental loads defer rows at or after ``cutoff`` to a
    later run. Tables are written to ``destination.database`` if configured, else under ``root``.
    """
    settings = read_config(config, variables)
    source_settings = settings["source"]
    database = open_database(spark, source_settings["database"])

    def load_table(table_settings: Settings) -> LoadReport:
        table_name = table_settings.get("destination", table_settings["name"])
        destination = _open_destination(
            spark, settings.get("destination"), root, table_name
        )
        scan_table = partial(
            db_table_scan,
            database,
            table_settings["name"],
            table_settings.get("schema"),
            table_settings.get("split_by"),
        )
        if table_settings["mode"] == "full":
            result = IncrementResult(None, destination.replace(scan_table()))
        elif table_settings["mode"] == "incremental":
            cursor = table_settings["cursor"]
            keys = table_settings.get("keys", ())
            high_water_mark = destination.mark(cursor)
            df = scan_table(
                where=_source_filter(
                    database, destination, cursor, high_water_mark, keys
                )
            )
            if cutoff is not None:
                df = df.filter(
                    column(cursor).isNull()
                    | (column(cursor) < timestamp_ntz_literal(cutoff))
                )
            result = _append_after_mark(high_water_mark, df, destination, cursor, keys)
        else:
            raise ValueError(
                f"table {table_name} has the unknown mode {table_settings['mode']!r}"
            )
        return LoadReport(table_name, *result, destination.read().count())

    return run_concurrently(spark, load_table, source_settings["table"])


def _open_destination(
    spark: SparkSession, settings: Settings | None, root: str, table_name: str
) -> Destination:
    if settings is None:
        return StoredTable(
            spark, f"{root}/destination/tables/{sanitize_path_segment(table_name)}"
        )
    database = open_database(spark, settings["database"])
    if not isinstance(database, JdbcDatabase):
        raise ValueError("a destination database must be reached through JDBC")
    return JdbcTable(database, table_name, settings.get("schema"))
