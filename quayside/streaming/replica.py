"""Replicate database tables from a change data capture (CDC) stream.

Each change has ``change_id``, ``committed_at``, ``table_name``, ``operation`` and the columns of
its target table. Unlike a cursor-based incremental load, this also captures updates and deletes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.columns import column, first_match, unique_column_name
from quayside.runtime import run_concurrently, staged
from quayside.sinks.merge import filter_new_keys, upsert
from quayside.sinks.table import StoredTable
from quayside.sources.database import Database, db_table_scan
from quayside.storage.paths import sanitize_path_segment
from quayside.streaming.inbox import build_foreach_batch_writer

_OPERATIONS = ["insert", "update", "delete"]
# CDC metadata stored with each row. Deleted rows are kept as tombstones so that a late-arriving
# older change cannot restore them.
_CDC_METADATA_COLUMNS = {
    "_committed_at": "timestamp_ntz",
    "_change_id": "bigint",
    "_deleted": "boolean",
}


@dataclass(frozen=True)
class Replica:
    """Replicated tables stored under ``root``. ``keys`` maps each table name to its key column."""

    spark: SparkSession
    root: str
    keys: Mapping[str, str]

    def copy_from(self, database: Database) -> None:
        """Load an initial snapshot of each table that has not been replicated yet."""
        null_metadata = {
            name: F.lit(None).cast(dtype)
            for name, dtype in _CDC_METADATA_COLUMNS.items()
        }

        def snapshot_table(name: str) -> None:
            if not (table := self._table(self.spark, name)).exists:
                table.append(db_table_scan(database, name).withColumns(null_metadata))

        run_concurrently(self.spark, snapshot_table, self.keys)

    def follow(self, changes: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Apply the latest committed change per key, tolerating duplicate and out-of-order input.

        Rolled-back changes are skipped, and invalid changes are written to the `quarantine`.
        """
        table_name = F.col("table_name")
        operation = F.col("operation")
        reject_reason = first_match(
            [
                ("unknown_table", ~table_name.isin(*self.keys).eqNullSafe(True)),
                ("unknown_operation", ~operation.isin(_OPERATIONS).eqNullSafe(True)),
                *(
                    ("no_key", (table_name == name) & column(key).isNull())
                    for name, key in self.keys.items()
                ),
            ]
        )
        committed_df = changes.filter(F.col("committed_at").isNotNull()).withColumn(
            "fault", reject_reason
        )
        return build_foreach_batch_writer(committed_df, self._store, checkpoint)

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows with their latest ``change_id`` (null for snapshot rows)."""
        current_df = (
            self._table(self.spark, name)
            .read()
            .filter(~F.col("_deleted").eqNullSafe(True))
        )
        return current_df.withColumnRenamed("_change_id", "change_id").drop(
            *_CDC_METADATA_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid changes, with the rejection reason in ``fault``."""
        return StoredTable(self.spark, f"{self.root}/quarantine").read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch, staging it once by table because Spark cannot push filters into it."""
        spark = batch_df.sparkSession
        # Spark falls back to sorting once a task's open files (one per table plus the quarantine)
        # reach this limit. The stream uses a cloned session, so the caller's is unaffected.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(self.keys) + 2)
        target_col = unique_column_name(batch_df.columns, "target")
        observation = Observation()
        routed_df = batch_df.withColumn(
            target_col, F.when(F.col("fault").isNull(), F.col("table_name"))
        )
        counts = F.array(*(F.count_if(F.col(target_col) == name) for name in self.keys))
        with staged(
            routed_df.observe(observation, counts.alias("counts")), [target_col]
        ) as staged_df:
            n_changes = {
                name: n for name, n in zip(self.keys, observation.get["counts"]) if n
            }

            def apply_table_changes(name: str) -> None:
                self._apply(
                    name,
                    staged_df.filter(F.col(target_col) == name).drop(target_col),
                    n_changes[name],
                )

            run_concurrently(spark, apply_table_changes, n_changes)
            self._set_aside(
                staged_df.filter(F.col(target_col).isNull()).drop(target_col)
            )

    def _apply(self, name: str, changes: DataFrame, n_changes: int) -> None:
        table = self._table(changes.sparkSession, name)
        is_delete = F.col("operation") == "delete"
        metadata = dict(
            zip(
                _CDC_METADATA_COLUMNS,
                [F.col("committed_at"), F.col("change_id"), is_delete],
            )
        )
        aligned_df = changes.withColumns(metadata).to(table.schema.toNullable())
        order_by = ["_committed_at", "_change_id"]
        # Any change supersedes a snapshot row, so Parquet statistics can prune the snapshot files.
        was_changed = F.col("_deleted").isNotNull()
        upsert(
            table,
            aligned_df,
            [self.keys[name]],
            order_by,
            rivals=was_changed,
            n_changes=n_changes,
        )

    def _set_aside(self, changes: DataFrame) -> None:
        quarantine = StoredTable(changes.sparkSession, f"{self.root}/quarantine")
        invalid_df = changes.dropDuplicates(["change_id"])
        if quarantine.exists:
            invalid_df = filter_new_keys(invalid_df, quarantine.read(), ["change_id"])
        quarantine.append(invalid_df)

    def _table(self, spark: SparkSession, name: str) -> StoredTable:
        return StoredTable(spark, f"{self.root}/tables/{sanitize_path_segment(name)}")
