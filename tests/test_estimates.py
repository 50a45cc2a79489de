"""Test approximate aggregates against exact results, and baseline models on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import mean

from pyspark.sql import functions as F

from quayside.datasets.deliveries import detect_anomalies
from quayside.operators.baselines import forecast_by_weekday
from quayside.operators.profile import estimate_cardinality, estimate_split_bounds
from quayside.queries import objects, sales
from quayside.sources.buckets import VersionedBucket
from quayside.streaming.objects import CHANGE_SCHEMA
from tests.brute_force import get_current_objects, read_table_rows
from tests.support import assert_rows, create_df


def assert_quantile(sorted_values, probability, value):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert lower_rank <= (probability + 0.005) * len(sorted_values) + 1
    assert upper_rank >= (probability - 0.005) * len(sorted_values) - 1


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    values = defaultdict(list)
    for row in read_table_rows(data_dir, "coffee_sales"):
        for period in ("all", f"{row['recorded_at']:%Y-%m}"):
            for column, value in row.items():
                values[period, column] += [] if value is None else [value]
    estimates = sales.approx_column_cardinality(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in estimates],
        [(*key, len(vals)) for key, vals in values.items()],
    )
    for period, column, _, estimate in estimates:
        exact = len(set(values[period, column]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    df = create_df(spark, "a string, b int", ("", None), ("", None))
    estimates_df = estimate_cardinality(df, F.lit("once")).filter("period = 'all'")
    assert_rows(estimates_df, [("all", "a", 2, 1), ("all", "b", 0, 0)])


def test_split_bounds_partition_sales_evenly(spark, data_dir):
    ids = sorted(row["sale_id"] for row in read_table_rows(data_dir, "coffee_sales"))
    bounds = sales.approx_split_bounds(spark, data_dir).collect()
    assert [row[:2] for row in bounds] == [(i, len(ids)) for i in range(1, 16)]
    for bound_no, _, bound in bounds:
        assert_quantile(ids, bound_no / 16, bound)


def test_split_bounds_preserve_large_id_precision_and_handle_empty_input(spark):
    df = spark.range(2**62 + 1, 2**62 + 600_001, 3)
    for bound_no, _, bound in estimate_split_bounds(df, "id", 4).collect():
        assert_quantile(range(2**62 + 1, 2**62 + 600_001, 3), bound_no / 4, bound)
    assert estimate_split_bounds(df.filter("id < 0"), "id", 4).collect() == []


def test_lag_quantiles_per_store(spark, data_dir):
    lags = defaultdict(list)
    for row in read_table_rows(data_dir, "coffee_sales"):
        if row["sold_at"]:
            lags[row["store_id"]].append(
                (row["recorded_at"] - row["sold_at"]) // timedelta.resolution
            )
    estimates = sales.approx_arrival_lag(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in estimates],
        [(store, len(vals)) for store, vals in lags.items()],
    )
    for store, _, *quantiles in estimates:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert_quantile(sorted(lags[store]), probability, value)


def test_forecast_is_as_accurate_as_weekday_mean_on_holdout(spark, data_dir):
    sale_ids = defaultdict(set)
    for row in read_table_rows(data_dir, "coffee_sales"):
        if row["store_id"] is not None and row["sold_at"]:
            sale_ids[row["store_id"], row["sold_at"].date()].add(row["sale_id"])
    days = [date(2025, 9, 1) + timedelta(offset) for offset in range(91)]
    stores = {store for store, day in sale_ids if day in days[:77]}
    forecast = sales.load_volume_forecast(spark, data_dir).collect()
    actual = [
        (store, day, len(sale_ids[store, day])) for store in stores for day in days[77:]
    ]
    assert_rows([row[:3] for row in forecast], actual)

    def weekday_mean(store, day):
        return mean(
            len(sale_ids[store, train_day])
            for train_day in days[day.weekday() : 77 : 7]
        )

    baseline_mae = mean(
        abs(volume - weekday_mean(store, day)) for store, day, volume in actual
    )
    assert (
        mean(abs(row.n_actual - row.n_expected) for row in forecast)
        <= 1.02 * baseline_mae
    )
    assert min(row.n_expected for row in forecast) >= 0


def test_forecast_excludes_horizon_from_training_data(spark):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(11)]
    volumes_df = create_df(
        spark,
        "key int, day date, volume int",
        *((1, d, 4) for d in days[:9]),
        (1, days[9], 999),
    )
    forecast_df = forecast_by_weekday(
        volumes_df, "key", days[0], days[8], horizon_days=2
    )
    assert_rows(forecast_df, [(1, days[9], 999, 4.0), (1, days[10], 0, 4.0)])


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    # Synthetic deliveries: each branch has its own order volume, price level and delay.
    rng, history, labels = random.Random(11), [], {}
    for branch in range(15):
        for week in range(14):
            key, day = f"p/{branch}/{week}.csv", datetime(2025, 1, 6) + timedelta(
                weeks=week
            )
            anomaly = (
                ["size", "width", "value", "delay", "faults"][branch % 5]
                if week == 9
                else None
            )
            labels[key] = anomaly
            n_orders = (
                2
                if anomaly == "size"
                else int((20 + 15 * branch) * rng.uniform(0.8, 1.2))
            )
            price = (10 + 5 * branch) * (100 if anomaly == "value" else 1)
            product, quantity = "tea" * (30 if anomaly == "width" else 1), (
                "?" if anomaly == "faults" else 1
            )
            lines = ["order_ref,order_date,product,quantity,amount"] + [
                f"{n:06},{day.date()},{product},{quantity},{price * rng.uniform(0.5, 1.5):.2f}"
                for n in range(n_orders)
            ]
            delay = timedelta(
                days=branch + (20 if anomaly == "delay" else 0), hours=rng.uniform(0, 9)
            )
            history.append((len(history), key, day + delay, "\n".join(lines).encode()))
    _, redelivered_key, _, content = history[0]
    history.append((len(history), redelivered_key, datetime(2025, 12, 1), content))
    scored_df = detect_anomalies(
        VersionedBucket(create_df(spark, CHANGE_SCHEMA, *history)), "p/"
    )
    expected = [(key, anomaly is not None, anomaly) for key, anomaly in labels.items()]
    assert_rows(scored_df.select("object_key", "is_anomaly", "reasons"), expected)


def test_every_sample_delivery_is_scored(spark, data_dir):
    scored_df = objects.delivery_anomaly_detection(spark, data_dir).dropna(
        subset=["score", "is_anomaly"]
    )
    assert_rows(
        scored_df.select("object_key"),
        [(row["object_key"],) for row in get_current_objects(data_dir)],
    )
