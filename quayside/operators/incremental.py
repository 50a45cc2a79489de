"""Cursor-based incremental loading: read a table's high-water mark and filter for newer rows."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import column, literal


class HighWaterMark(NamedTuple):
    """The maximum stored cursor value, or ``None`` if there are no rows or all cursors are null."""

    value: Any = None
    has_rows: bool = False


def get_high_water_mark(target_df: DataFrame, cursor: str) -> HighWaterMark:
    """Collect the high-water mark to the driver so filters on it can be pushed down to a source."""
    value, n_rows = target_df.agg(F.max(column(cursor)), F.count("*")).first()
    return HighWaterMark(value, n_rows > 0)


def incremental_filter(
    df: DataFrame, cursor: str, high_water_mark: Any, inclusive: bool = False
) -> DataFrame:
    """Return rows whose cursor is past ``high_water_mark``, or all rows if it is ``None``."""
    if high_water_mark is None:
        return df
    bound = literal(high_water_mark, df.schema[cursor].dataType)
    return df.filter(column(cursor) >= bound if inclusive else column(cursor) > bound)


def filter_new_rows(
    df: DataFrame, cursor: str, high_water_mark: HighWaterMark, inclusive: bool = False
) -> DataFrame:
    """Return the rows to load after ``high_water_mark``. Only an empty target gets null cursors."""
    if high_water_mark.has_rows and high_water_mark.value is None:
        return df.filter(column(cursor).isNotNull())
    return incremental_filter(df, cursor, high_water_mark.value, inclusive)


def describe_high_water_mark(target_df: DataFrame, cursor: str) -> DataFrame:
    """Return one row with the high-water ``mark``, ``n_rows``, and tied and null cursor counts."""
    values = target_df.select(column(cursor).alias("value"))
    values_with_mark = values.withColumn("mark", values.agg(F.max("value")).scalar())
    return values_with_mark.agg(
        F.max("value").alias("mark"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value") == F.col("mark")).alias("n_at_mark"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
    )


def audit_cursor(df: DataFrame, cursor: str, arrival: str) -> DataFrame:
    """Simulate daily incremental loads, comparing each row's ``cursor`` to the high-water mark.

    Returns counts per arrival date. Only ``n_newer`` would be loaded; ``n_null``, ``n_tied`` and
    ``n_older`` would be missed.
    """
    arrivals = df.select(
        column(arrival).cast("date").alias("arrival_date"),
        column(cursor).alias("value"),
    )
    # There is one high-water mark per day, which bounds the size of the window and the broadcast.
    prior_days_window = Window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_marks = (
        arrivals.groupBy("arrival_date")
        .agg(F.max("value").alias("value"))
        .select("arrival_date", F.max("value").over(prior_days_window).alias("mark"))
    )
    value, mark = F.col("value"), F.col("mark")
    return (
        arrivals.join(F.broadcast(daily_marks), "arrival_date")
        .groupBy("arrival_date", "mark")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(value.isNotNull() & (mark.isNull() | (value > mark))).alias(
                "n_newer"
            ),
            F.count_if(value == mark).alias("n_tied"),
            F.count_if(value < mark).alias("n_older"),
        )
    )
