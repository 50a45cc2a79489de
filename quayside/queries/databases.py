"""Read, export and validate the music store database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets import music_store
from quayside.operators.incremental import incremental_filter
from quayside.operators.profile import profile_columns
from quayside.plans import database_exports
from quayside.queries import inputs
from quayside.runtime import scratch_folder
from quayside.sinks.exports import csv_export
from quayside.sources.database import db_query_scan, db_table_scan

CONTACTS = "SELECT customer_id, first_name, last_name, phone, email, support_rep_id FROM customers"


def db_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customers in four range partitions on a column with nulls and duplicates."""
    database = inputs.open_music_store(spark, data_dir)
    return db_table_scan(database, "customers", split_by="support_rep_id", partitions=4)


def db_query_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customers' contact columns, pushing the projection down to the source."""
    return db_query_scan(inputs.open_music_store(spark, data_dir), CONTACTS)


def invoices_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices after a high-water mark set to the start of 1 November."""
    invoices_df = inputs.open_music_store(spark, data_dir).table("invoices")
    return incremental_filter(invoices_df, "invoice_date", inputs.NOVEMBER)


def config_driven_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables listed in a config file and return the manifest."""
    manifest_df = database_exports.ingest_by_config(
        spark,
        inputs.CONFIGS / "store_export.yml",
        scratch_folder(spark, "config-export"),
        inputs.RUN_DATE,
        variables={"data_dir": data_dir},
    )
    counts_df = manifest_df.withColumn("column_names", F.array_size("column_names"))
    return counts_df.withColumnRenamed("column_names", "n_columns")


def catalog_driven_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables listed in the database catalog and return the manifest."""
    database = inputs.open_music_store(spark, data_dir)
    root = scratch_folder(spark, "catalog-export")
    manifest_df = database_exports.ingest_by_catalog(database, root, inputs.RUN_DATE)
    return manifest_df.withColumn("column_names", F.array_join("column_names", ","))


def db_consistent_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a consistent snapshot of all tables and report each table's max key and row count."""
    database = inputs.open_music_store(spark, data_dir)
    root = scratch_folder(spark, "consistent-export")
    return database_exports.export_snapshot(database, music_store.PRIMARY_KEYS, root)


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every table in the catalog, using exact counts."""
    database = inputs.open_music_store(spark, data_dir)
    tables = {
        name: db_table_scan(database, name)
        for name in database.catalog()
        if database.has_table(name)
    }
    return profile_columns(spark, tables)


def db_foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that have no matching parent row."""
    return music_store.audit_foreign_keys(inputs.open_music_store(spark, data_dir))


def invoice_lines_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export invoice lines as one denormalized CSV table."""
    lines_df = music_store.invoice_lines(inputs.open_music_store(spark, data_dir))
    return csv_export(
        lines_df, f"{scratch_folder(spark, 'invoice-lines')}/invoice_lines.csv"
    )


def invoice_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices whose totals do not reconcile with their line items."""
    database = inputs.open_music_store(spark, data_dir)
    return music_store.reconcile_invoices(
        database.table("invoices"), database.table("invoice_items")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer record to a group of records that refer to the same person."""
    return music_store.group_duplicate_customers(
        inputs.open_music_store(spark, data_dir).table("customers")
    )


def employee_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager, hierarchy depth and team totals.

    The totals are team size, customer count and invoiced amount.
    """
    database = inputs.open_music_store(spark, data_dir)
    return music_store.compute_team_totals(
        *map(database.table, ("employees", "customers", "invoices"))
    )
