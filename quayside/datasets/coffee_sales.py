"""Schema, validation rules and metrics for a coffee chain's point-of-sale (POS) table.

The table is append-only: a correction or cancellation reuses the ``sale_id`` with a later
``recorded_at``. ``sold_at`` comes from the POS terminal's clock, so it can be null, incorrect or
far in the past.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import micros_between
from quayside.operators.baselines import forecast_by_weekday
from quayside.operators.changes import compare_groups
from quayside.operators.groups import AggregateSpec
from quayside.operators.profile import estimate_quantiles
from quayside.plans.totals import TotalsSpec

SCHEMA = (
    "sale_id bigint, sold_at timestamp_ntz, recorded_at timestamp_ntz, store_id bigint,"
    " card_id bigint, product string, cup_size string, quantity int, unit_price decimal(10,2),"
    " payment string, voided boolean, note string"
)
# Deduplication key: rows that match on these columns are duplicates.
ROW_KEY = ["sale_id", "recorded_at"]

_LATE_THRESHOLD_MICROS = 3_600_000_000


def rejection_rules() -> list[tuple[str, Column]]:
    """Return the ``(reason, condition)`` pairs that reject a row, in evaluation order."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    return [
        ("no_time", F.col("sold_at").isNull()),
        ("future_time", F.col("sold_at") > F.col("recorded_at")),
        ("no_store", F.col("store_id").isNull()),
        ("bad_quantity", quantity.isNull() | (quantity < 1)),
        ("bad_price", price.isNull() | (price < 0)),
    ]


def daily_totals() -> TotalsSpec:
    """Return the spec for daily sales and revenue per store, excluding voided and undated sales."""
    return TotalsSpec(
        key="sale_id",
        cursor="recorded_at",
        counts=~F.col("voided").eqNullSafe(True) & F.col("sold_at").isNotNull(),
        groups=_store_day_keys(),
        count="n_sales",
        amounts={"revenue": _amount()},
    )


def reconcile_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the store and day pairs whose row counts differ between source and target."""
    return compare_groups(source, target, _store_day_keys(), _amount()).filter(
        "n_source != n_stored"
    )


def arrival_metrics() -> dict[str, AggregateSpec]:
    """Return aggregate specs for row count, rows over an hour late, and maximum arrival lag."""
    return {
        "n_rows": (F.sum, F.lit(1)),
        "n_late": (
            F.sum,
            F.when(_arrival_lag() > _LATE_THRESHOLD_MICROS, 1).otherwise(0),
        ),
        "max_lag_micros": (F.max, _arrival_lag()),
    }


def estimate_lags(sales: DataFrame) -> DataFrame:
    """Estimate arrival lag percentiles per store, for sizing a load's lookback window."""
    percentiles = (50, 95, 99)
    lags = estimate_quantiles(
        sales, _arrival_lag(), [p / 100 for p in percentiles], ["store_id"]
    )
    quantiles = [
        F.col("quantiles")[i].alias(f"p{p}_micros") for i, p in enumerate(percentiles)
    ]
    return lags.select("store_id", "n_rows", *quantiles)


def forecast_volumes(
    sales: DataFrame, train_start: date, train_end: date, horizon_days: int
) -> DataFrame:
    """Return actual and forecast sales volumes per store for the days after the training period."""
    volumes = (
        sales.dropna(subset=["store_id", "sold_at"])
        .groupBy("store_id", F.col("sold_at").cast("date").alias("day"))
        .agg(F.count_distinct("sale_id").alias("volume"))
    )
    forecast = forecast_by_weekday(
        volumes, "store_id", train_start, train_end, horizon_days
    )
    return forecast.withColumnRenamed("day", "sale_date")


def _store_day_keys() -> dict[str, Column]:
    return {"store_id": F.col("store_id"), "sale_date": F.col("sold_at").cast("date")}


def _amount() -> Column:
    return (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)")


def _arrival_lag() -> Column:
    return micros_between(F.col("sold_at"), F.col("recorded_at"))
