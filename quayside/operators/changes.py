"""Change detection and reconciliation between two snapshots, in one pass and one shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import first_match


def pair_old_and_new(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order_columns: Sequence[str],
    in_old: Column,
    in_new: Column,
) -> DataFrame:
    """Return ``old`` and ``new`` structs with each key's latest values in the two snapshots.

    A row may belong to both snapshots. A struct is null if the key is absent from that snapshot.
    """
    values = F.struct(*value_columns)
    sort_key = F.struct(*order_columns)
    return df.groupBy(*keys).agg(
        F.max_by(values, F.when(in_old, sort_key)).alias("old"),
        F.max_by(values, F.when(in_new, sort_key)).alias("new"),
    )


def classify_changes(
    paired_df: DataFrame,
    added: str = "added",
    removed: str = "removed",
    changed: str = "changed",
) -> DataFrame:
    """Keep rows where ``old`` and ``new`` differ, and add the change type as ``change``."""
    old, new = F.col("old"), F.col("new")
    change_type = first_match([(added, old.isNull()), (removed, new.isNull())], changed)
    return paired_df.filter(~old.eqNullSafe(new)).withColumn("change", change_type)


def compare_groups(
    source_df: DataFrame,
    target_df: DataFrame,
    group_exprs: Mapping[str, Column],
    amount: Column,
) -> DataFrame:
    """Reconcile row counts and amounts between source and target for each group.

    Returns the counts ``n_source`` and ``n_stored``, and ``amount_missing`` (source minus target).
    """
    keys = [expr.alias(name) for name, expr in group_exprs.items()]
    return (
        source_df.select(
            *keys, amount.alias("_amount"), F.lit(True).alias("_is_source")
        )
        .union(target_df.select(*keys, -amount, F.lit(False)))
        .groupBy(*group_exprs)
        .agg(
            F.count_if("_is_source").alias("n_source"),
            F.count_if(~F.col("_is_source")).alias("n_stored"),
            F.coalesce(F.sum("_amount"), F.lit(0)).alias("amount_missing"),
        )
    )


def find_orphaned_foreign_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each ``missing_id`` absent from the parent, with its child row count ``n_rows``.

    The child is aggregated by foreign key first, so a hot key enters the join as a single row.
    """
    key_counts = (
        child_df.filter(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias("missing_id"))
        .agg(F.count("*").alias("n_rows"))
    )
    return key_counts.join(
        parent_df.select(F.col(parent_key).alias("missing_id")),
        "missing_id",
        "left_anti",
    )
