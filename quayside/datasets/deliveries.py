"""Load and monitor the order CSV files that branches upload under ``<prefix><branch>/...``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv_text import parse_header
from quayside.functions.text import decode_utf8
from quayside.functions.times import micros_between, parse_time
from quayside.operators.baselines import add_robust_z_scores
from quayside.operators.changes import pair_old_and_new, classify_changes
from quayside.operators.convert import convert_types
from quayside.operators.profile import infer_column_types
from quayside.runtime import materialize
from quayside.sinks.exports import RoutedOutput, export_with_quarantine
from quayside.sources.buckets import VERSION_ORDER, Bucket, VersionedBucket
from quayside.sources.delimited import parse_csv_cells, parse_csv_records

# Column types of a delivered file. Older files lack the channel column.
ORDER_TYPES = {
    "order_ref": "string",
    "order_date": "date",
    "product": "string",
    "quantity": "int",
    "amount": "decimal(12,2)",
    "channel": "string",
}
REQUIRED_COLUMNS = [name for name in ORDER_TYPES if name != "channel"]

# Lower bound on the spread used to score each per-file metric. The first three are on a
# log scale, so 0.1 is about 10%; delay is in hours.
_MIN_SPREADS = {"size": 0.1, "width": 0.1, "value": 0.1, "delay": 24.0, "faults": 0.05}
# These metrics are averaged over a file's records, so they are noisier for small files.
_AVERAGE_METRICS = ["width", "value", "faults"]
_MICROS_PER_HOUR = 3_600_000_000


def load_orders(bucket: Bucket, prefix: str, folder: str) -> RoutedOutput:
    """Load all CSV objects into one typed table, overwriting the previous load.

    Records whose field count differs from the header's are quarantined as raw text. In the
    remaining records, values that fail type conversion become null.
    """
    records = _parse_typed_records(
        bucket.objects(prefix, ".csv").select("object_key", "content")
    )
    flagged = records.withColumn(
        "record", F.when(~F.col("fits_header"), F.col("record"))
    )
    table, quarantine = export_with_quarantine(
        flagged.drop("fits_header"), folder, F.col("record").isNotNull()
    )
    return RoutedOutput(
        table.drop("record"), quarantine.select("object_key", "record_no", "record")
    )


def detect_header_drift(bucket: Bucket, prefix: str) -> DataFrame:
    """Return the file count, modification time range and ``is_complete`` flag per ``header``."""
    files = bucket.objects(
        prefix, ".csv", names=parse_header(decode_utf8(F.col("content")))
    )
    is_complete = F.size(F.array_except(F.lit(REQUIRED_COLUMNS), "names")) == 0
    return files.groupBy(F.array_join("names", ",").alias("header")).agg(
        F.count("*").alias("n_files"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
        F.bool_and(is_complete).alias("is_complete"),
    )


def infer_types(bucket: Bucket, prefix: str) -> DataFrame:
    """Infer a ``proposed_type`` for every column found in any file, using all its values."""
    return infer_column_types(
        parse_csv_cells(bucket.objects(prefix, ".csv").select("content"))
    )


def diff_orders(
    bucket: VersionedBucket, prefix: str, since: date | datetime
) -> DataFrame:
    """Return the orders inserted, updated or deleted between the snapshot at ``since`` and now.

    Only the latest record per order is compared, so moving an order to another file is not a
    change. Files present in both snapshots are parsed once.
    """
    key, *value_cols = REQUIRED_COLUMNS
    records = parse_csv_records(
        bucket.then_and_now(since, prefix, ".csv"), REQUIRED_COLUMNS
    )
    paired = pair_old_and_new(
        records.filter("fits_header").dropna(subset=key),
        [key],
        value_cols,
        [*VERSION_ORDER, "record_no"],
        in_old=F.col("in_old"),
        in_new=F.col("in_new"),
    )
    return classify_changes(paired, "insert", "delete", "update").select(
        key,
        "change",
        *(F.col(side)["amount"].alias(f"{side}_amount") for side in ("old", "new")),
    )


def find_missing_deliveries(
    bucket: VersionedBucket, prefix: str, last_due: date
) -> DataFrame:
    """Return the weeks with no file for each branch, starting from its first-ever delivery.

    Files are assigned to weeks (starting Monday) by the date in their name, ``sales_<date>.csv``.
    ``last_due`` is any date in the latest week for which files are already due.
    """
    date_str = F.regexp_extract("object_key", r"/sales_([0-9-]{10})[^/]*\z", 1)
    week = F.trunc(parse_time(date_str, "yyyy-MM-dd").cast("date"), "week").alias(
        "week"
    )
    last_week = F.trunc(F.lit(last_due), "week")
    all_keys = bucket.first_writes(prefix, ".csv").select(
        "object_key", F.lit(False).alias("is_held")
    )
    # Each branch's set is bounded at one entry per calendar week, regardless of file count.
    present_weeks = F.collect_set(F.when(F.col("is_held"), F.col("week")))
    delivered = (
        all_keys.union(bucket.listing(prefix, ".csv").select("object_key", F.lit(True)))
        .select(_extract_branch(prefix).alias("branch"), week, "is_held")
        .filter(F.col("week") <= last_week)
        .groupBy("branch")
        .agg(F.min("week").alias("first_week"), present_weeks.alias("weeks"))
    )
    due_weeks = F.sequence("first_week", last_week, F.expr("INTERVAL 7 DAYS"))
    return delivered.select(
        "branch", F.explode(F.array_except(due_weeks, "weeks")).alias("week")
    )


def detect_anomalies(
    bucket: VersionedBucket, prefix: str, threshold: float = 4.0
) -> DataFrame:
    """Compute an anomaly score for each CSV file against its branch's baseline.

    The metrics are ``size`` (record count), ``width`` (typical record length), ``value`` (typical
    order amount), ``faults`` (invalid record rate) and ``delay`` (time from the median order date
    to the first upload, so correcting a file does not make it late). ``score`` is the largest
    absolute robust z-score, and ``reasons`` lists the metrics whose scores exceed ``threshold``.
    """
    metrics = materialize(_compute_file_metrics(bucket, prefix))
    min_spreads = {name: F.lit(spread) for name, spread in _MIN_SPREADS.items()}
    variances = metrics.agg(
        *(F.avg(f"{name}_variance") for name in _AVERAGE_METRICS)
    ).first()
    for name, variance in zip(_AVERAGE_METRICS, variances):
        standard_error = F.sqrt(F.try_divide(F.lit(variance or 0.0), "n_records"))
        min_spreads[name] = F.greatest(min_spreads[name], standard_error)

    scored = add_robust_z_scores(metrics, "branch", min_spreads)
    abs_z_scores = {name: F.abs(f"scores.{name}") for name in min_spreads}
    reasons = [
        F.when(z_score > threshold, name) for name, z_score in abs_z_scores.items()
    ]
    score = F.greatest(*abs_z_scores.values())
    return scored.select(
        "object_key",
        "branch",
        "first_written",
        "n_bytes",
        "n_records",
        F.round(score, 3).alias("score"),
        (score > threshold).alias("is_anomaly"),
        F.nullif(F.concat_ws(",", *reasons), F.lit("")).alias("reasons"),
    )


def _extract_branch(prefix: str) -> Column:
    return F.substring_index(F.substr("object_key", F.lit(len(prefix) + 1)), "/", 1)


def _parse_typed_records(files: DataFrame) -> DataFrame:
    return convert_types(
        parse_csv_records(files, list(ORDER_TYPES)), ORDER_TYPES, on_error="null"
    )


def _compute_file_metrics(bucket: VersionedBucket, prefix: str) -> DataFrame:
    """Compute per-file metrics, using logs and a median to dampen a mistyped amount or date."""
    null_flags = F.array(*(F.col(name).isNull() for name in REQUIRED_COLUMNS))
    record_metrics = {
        "width": F.log(F.length("record")),
        "value": F.asinh("amount"),
        "faults": (~F.col("fits_header") | F.array_contains(null_flags, True)).cast(
            "int"
        ),
    }
    file_stats = (
        _parse_typed_records(
            bucket.objects(prefix, ".csv").select("object_key", "content")
        )
        .withColumns(record_metrics)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_records"),
            F.percentile_approx("order_date", 0.5)
            .cast("timestamp_ntz")
            .alias("ordered_at"),
            *(F.avg(name).alias(name) for name in _AVERAGE_METRICS),
            *(F.var_samp(name).alias(f"{name}_variance") for name in _AVERAGE_METRICS),
        )
    )
    delay = (
        micros_between(F.col("ordered_at"), F.col("first_written")) / _MICROS_PER_HOUR
    )
    return (
        bucket.listing(prefix, ".csv")
        .join(bucket.first_writes(prefix, ".csv"), "object_key")
        .join(file_stats, "object_key", "left")
        .fillna(0, "n_records")
        .withColumns(
            {
                "branch": _extract_branch(prefix),
                "size": F.log1p("n_records"),
                "delay": delay,
            }
        )
    )
