"""Queries that load the coffee sales table with each load strategy and validate the results."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets import coffee_sales
from quayside.functions.times import timestamp_ntz_literal, month_start
from quayside.operators.incremental import audit_cursor, describe_high_water_mark
from quayside.operators.profile import estimate_cardinality, estimate_split_bounds
from quayside.plans import table_loads
from quayside.plans.compaction import compact
from quayside.plans.totals import refresh_totals
from quayside.queries import inputs
from quayside.runtime import materialize, scratch_folder
from quayside.sinks.exports import csv_export
from quayside.sinks.table import StoredTable
from quayside.sources.parquet import ParquetDatabase, read_dataset

LOOKBACK_WINDOW = timedelta(days=3)
TRAINING_PERIOD = date(2025, 9, 1), date(2025, 11, 16)


def coffee_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two full loads of ``coffee.sales``; the second overwrites the first."""
    database = ParquetDatabase(spark, data_dir, {"coffee.sales": "coffee_sales"})
    target = _create_scratch_table(spark, "full-load")
    for _ in range(2):
        table_loads.load_full_table(database, "sales", target, schema="coffee")
    return target.read()


def coffee_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental appends on ``sold_at``; ``load_no`` is the run that wrote the row."""
    return _append_by_run(spark, data_dir, keys=[])


def coffee_keyed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `coffee_incremental_append`, but include high-water mark ties and deduplicate by key."""
    return _append_by_run(spark, data_dir, coffee_sales.ROW_KEY)


def coffee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three upserts into a table of current sales, applying corrections and cancellations."""
    target = _create_scratch_table(spark, "upsert")
    for source in inputs.read_sales_by_run(spark, data_dir).values():
        table_loads.incremental_upsert(
            source, target, "recorded_at", ["sale_id"], F.col("voided")
        )
    return target.read()


def coffee_lookback_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads with a three-day lookback and report which last wrote each sale date."""
    path = f"{scratch_folder(spark, 'lookback')}/coffee_sales"
    starts = {
        1: None,
        2: inputs.OCTOBER - LOOKBACK_WINDOW,
        3: inputs.NOVEMBER - LOOKBACK_WINDOW,
    }
    for run_no, source in inputs.read_sales_by_run(spark, data_dir).items():
        sales = source.withColumns(
            {"load_no": F.lit(run_no), "sale_date": F.to_date("sold_at")}
        )
        loaded = table_loads.lookback_reload(sales, path, "sale_date", starts[run_no])
    return loaded.groupBy("sale_date").agg(
        F.max("load_no").alias("load_no"),
        F.count("*").alias("n_rows"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def coffee_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales table, quarantine invalid rows and return each row's outcome."""
    path = f"{scratch_folder(spark, 'validated')}/coffee_sales"
    valid, quarantined = table_loads.load_with_validation(
        inputs.read_sales(spark, data_dir), path, coffee_sales.rejection_rules()
    )
    return valid.union(quarantined).select(*coffee_sales.ROW_KEY, "outcome")


def coffee_daily_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a summary table of sales and revenue per store and day over three runs."""
    root = scratch_folder(spark, "daily-totals")
    ledger = StoredTable(spark, f"{root}/ledger")
    summary = StoredTable(spark, f"{root}/daily_totals", partition_by=["sale_date"])
    for source in inputs.read_sales_by_run(spark, data_dir).values():
        refresh_totals(source, coffee_sales.daily_totals(), ledger, summary)
    return summary.read()


def coffee_landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition sales by arrival date, compact by month and count rows and files per month."""
    table = _create_scratch_table(spark, "compaction", partition_by=["arrival_date"])
    table.append(
        inputs.read_sales(spark, data_dir).withColumn(
            "arrival_date", F.to_date("recorded_at")
        )
    )
    month = month_start(F.col("arrival_date"))
    by_month = table.read_with_files().groupBy(month.alias("arrival_month"))
    file_counts_before = materialize(
        by_month.agg(F.count_distinct("_file").alias("files_before"))
    )
    compact(table, "arrival_month", month)
    table.expire()
    compacted_stats = (
        table.read_with_files()
        .groupBy(month.alias("arrival_month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.size(F.collect_set("arrival_date")).cast("bigint").alias("n_days"),
            F.max("recorded_at").alias("last_recorded_at"),
            F.count_distinct("_file").alias("files_after"),
        )
    )
    return compacted_stats.join(file_counts_before, "arrival_month").select(
        "arrival_month",
        "n_rows",
        "n_days",
        "last_recorded_at",
        "files_before",
        "files_after",
    )


def coffee_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts with the source after a 1 November load and an append on ``sold_at``."""
    source = inputs.read_sales(spark, data_dir)
    in_first_load = F.col("recorded_at") < timestamp_ntz_literal(inputs.NOVEMBER)
    high_water_mark = source.filter(in_first_load).agg(F.max("sold_at")).scalar()
    return coffee_sales.reconcile_row_counts(
        source, source.filter(in_first_load | (F.col("sold_at") > high_water_mark))
    )


def coffee_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append on ``sold_at``, then reload each store and date that missed late-arriving rows."""
    target = _create_scratch_table(spark, "repair")
    for source in inputs.read_sales_by_run(spark, data_dir).values():
        sales = source.withColumn("sale_date", F.to_date("sold_at"))
        table_loads.incremental_append(sales, target, "sold_at")
    table_loads.repair_table(sales, target, ["store_id", "sale_date"])
    return target.read().drop("sale_date")


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales table to CSV and read it back; the round trip is lossless."""
    path = f"{scratch_folder(spark, 'csv')}/coffee_sales.csv"
    return csv_export(inputs.read_sales(spark, data_dir), path)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate cursor column's high-water mark, with counts of ties and nulls."""
    cursors = {"coffee_sales": ["sold_at", "recorded_at"], "invoices": ["invoice_date"]}
    tables = {name: read_dataset(spark, data_dir, name) for name in cursors}
    summaries = [
        describe_high_water_mark(df, cursor).select(
            F.lit(name).alias("table_name"), F.lit(cursor).alias("cursor_column"), "*"
        )
        for name, df in tables.items()
        for cursor in cursors[name]
    ]
    return reduce(DataFrame.union, summaries)


def cursor_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a daily load on ``sold_at`` would capture and miss, per arrival date."""
    return audit_cursor(
        inputs.read_sales(spark, data_dir), "sold_at", arrival="recorded_at"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, per arrival month and overall."""
    month = F.date_format(month_start(F.col("recorded_at")), "yyyy-MM")
    return estimate_cardinality(inputs.read_sales(spark, data_dir), month)


def approx_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ``sale_id`` bounds that split the table into 16 ranges of similar size."""
    return estimate_split_bounds(
        inputs.read_sales(spark, data_dir), "sale_id", ranges=16
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each store's arrival lag."""
    return coffee_sales.estimate_lags(inputs.read_sales(spark, data_dir))


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast sales per store for the two weeks after the training period."""
    return coffee_sales.forecast_volumes(
        inputs.read_sales(spark, data_dir), *TRAINING_PERIOD, 14
    )


def _append_by_run(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    target = _create_scratch_table(spark, "append")
    for run_no, source in inputs.read_sales_by_run(spark, data_dir).items():
        sales = source.withColumn("load_no", F.lit(run_no))
        table_loads.incremental_append(sales, target, "sold_at", keys)
    return target.read()


def _create_scratch_table(
    spark: SparkSession, label: str, **options: list[str]
) -> StoredTable:
    return StoredTable(spark, f"{scratch_folder(spark, label)}/coffee_sales", **options)
