"""Per-source baselines for detecting incomplete or anomalous loads."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
_MAD_TO_SIGMA = 1.4826
# Number of rows at which a group's own MAD has the same weight as the pooled MAD.
_PRIOR_WEIGHT = 10


def forecast_by_weekday(
    volumes: DataFrame, key: str, train_start: date, train_end: date, horizon_days: int
) -> DataFrame:
    """Forecast each key's daily volume for the ``horizon_days`` days after ``train_end``.

    ``volumes`` has one ``volume`` per key and ``day``; missing days count as 0. Returns the key,
    ``day``, ``n_actual`` and ``n_expected``. The forecast is the key's weekday mean over the
    inclusive training period, shrunk towards its overall mean to the extent that Poisson noise
    could explain its weekly seasonality (the James-Stein estimator). Keys with no volume in the
    training period are excluded.
    """
    n_days = (train_end - train_start).days + 1
    if n_days < 7:
        raise ValueError("learning takes at least one whole week")
    weekday_counts = Counter(
        (train_start + timedelta(days)).weekday() for days in range(n_days)
    )
    horizon = [F.lit(train_end + timedelta(days)) for days in (1, horizon_days)]

    day = F.col("day")
    is_training = F.col("day") <= F.lit(train_end)

    def sum_volume_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("volume")).otherwise(0))

    means = [
        sum_volume_if(is_training & (F.weekday(day) == d)) / weekday_counts[d]
        for d in range(7)
    ]
    # The list is bounded: at most one entry per day of the horizon.
    actuals = F.collect_list(F.when(~is_training, F.struct(day, "volume")))
    key_stats = (
        volumes.filter(day.between(F.lit(train_start), horizon[1]))
        .groupBy(key)
        .agg(
            (sum_volume_if(is_training) / n_days).alias("level"),
            F.array(*means).alias("means"),
            F.map_from_entries(actuals).alias("actual"),
        )
        .filter(F.col("level") > 0)
    )

    level = F.col("level")
    sum_of_squares = reduce(
        add, [F.pow(F.col("means")[d] - level, 2) for d in range(7)]
    )
    noise_variance = level * 7 / n_days
    weight = F.greatest(
        F.lit(0.0), 1 - F.try_divide((7 - 3) * noise_variance, sum_of_squares)
    )
    return key_stats.withColumn("day", F.explode(F.sequence(*horizon))).select(
        key,
        day,
        F.coalesce(F.try_element_at("actual", day), F.lit(0)).alias("n_actual"),
        ((1 - weight) * level + weight * F.get("means", F.weekday(day))).alias(
            "n_expected"
        ),
    )


def add_robust_z_scores(
    df: DataFrame, group_key: str, min_stddevs: Mapping[str, Column]
) -> DataFrame:
    """Add a ``scores`` struct with each row's robust z-scores relative to its group's medians.

    Uses the median and MAD so that outliers cannot mask themselves by inflating the baseline.
    The MAD of a small group is shrunk towards the pooled MAD. ``min_stddevs`` maps each metric
    column to a floor on its standard deviation (its inherent noise). ``df`` is read twice.
    """

    def median(value: Column) -> Column:
        return F.percentile_approx(value, 0.5)

    medians = F.struct(*(median(F.col(name)).alias(name) for name in min_stddevs))
    medians_df = df.groupBy(group_key).agg(medians.alias("_centre"))
    hashed_df = df.withColumn("_row", F.xxhash64(*map(column, df.columns)))
    joined_df = materialize(
        lookup_join(hashed_df, medians_df, [group_key], "_row", "inner")
    )
    residuals = {name: F.col(name) - F.col("_centre")[name] for name in min_stddevs}

    mads = {name: median(F.abs(residual)) for name, residual in residuals.items()}
    pooled_mads = joined_df.agg(*mads.values()).first()
    stddevs = []
    for name, pooled_mad in zip(mads, pooled_mads):
        weighted_sum = F.count(name) * mads[name] + _PRIOR_WEIGHT * (pooled_mad or 0.0)
        stddevs.append(
            (_MAD_TO_SIGMA * weighted_sum / (F.count(name) + _PRIOR_WEIGHT)).alias(name)
        )
    stddevs_df = joined_df.groupBy(group_key).agg(F.struct(*stddevs).alias("_spread"))

    scores = [
        (residuals[name] / F.greatest(F.col("_spread")[name], min_stddev)).alias(name)
        for name, min_stddev in min_stddevs.items()
    ]
    with_stats_df = lookup_join(joined_df, stddevs_df, [group_key], "_row", "inner")
    return with_stats_df.select(*df.columns, F.struct(*scores).alias("scores"))
