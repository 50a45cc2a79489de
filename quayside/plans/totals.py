"""Incrementally maintain aggregates, handling late-arriving rows, corrections and cancellations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.groups import latest_per_key
from quayside.operators.incremental import filter_new_rows
from quayside.runtime import materialize
from quayside.sinks.merge import merge
from quayside.sinks.table import StoredTable


@dataclass(frozen=True)
class TotalsSpec:
    """Defines per-group counts and sums over the latest row for each key.

    A key is included while its latest row by ``cursor`` satisfies the ``counts`` predicate.
    ``count`` names the output column holding the number of keys. Null amounts are treated as 0.
    """

    key: str
    cursor: str
    counts: Column
    groups: Mapping[str, Column]
    count: str
    amounts: Mapping[str, Column]
    amount_type: str = "decimal(38,2)"


def refresh_totals(
    source_df: DataFrame, totals: TotalsSpec, ledger: StoredTable, summary: StoredTable
) -> None:
    """Refresh ``summary`` incrementally, at a cost proportional to the changes.

    The ``ledger`` is append-only: a changed key gets one entry reversing its previous contribution
    and one for its new state. The summary tracks the last ledger load it applied, so if a run
    fails between the two writes, the next run completes it.
    """
    _append_ledger_entries(source_df, totals, ledger)

    def sum_by_group(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in (totals.count, *totals.amounts)]
        return df.groupBy(*totals.groups).agg(*sums)

    unapplied_df = ledger.read().filter(
        F.col("load_no") > summary.progress.get("ledger", 0)
    )
    merge(
        summary,
        materialize(sum_by_group(unapplied_df)),
        list(totals.groups),
        lambda df: sum_by_group(df).filter(F.col(totals.count) != 0),
        progress={"ledger": ledger.load_no},
    )


def _append_ledger_entries(
    source_df: DataFrame, totals: TotalsSpec, ledger: StoredTable
) -> None:
    key, cursor = totals.key, totals.cursor
    changes_df = filter_new_rows(source_df, cursor, ledger.mark(cursor)).select(
        key,
        *(group_expr.alias(name) for name, group_expr in totals.groups.items()),
        cursor,
        totals.counts.cast("bigint").alias(totals.count),
        *(
            F.coalesce(amount_expr, F.lit(0)).cast(totals.amount_type).alias(name)
            for name, amount_expr in totals.amounts.items()
        ),
    )
    entries_df = latest_per_key(changes_df, [key], [cursor])
    if ledger.exists:
        negated_sums = [
            (-F.sum(name)).alias(name) for name in (totals.count, *totals.amounts)
        ]
        previous_entries_df = ledger.read().join(
            changes_df.select(key).distinct(), key, "left_semi"
        )
        entries_df = entries_df.union(
            previous_entries_df.groupBy(key, *totals.groups).agg(
                F.max(cursor), *negated_sums
            )
        )
    nonzero_entries_df = entries_df.filter(F.col(totals.count) != 0)
    ledger.append(nonzero_entries_df.withColumn("load_no", F.lit(ledger.load_no + 1)))
