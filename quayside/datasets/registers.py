"""Track changes in the monthly auditor and liquidator registers that offices publish as workbooks.

``workbooks`` has the columns ``workbook_id``, ``published_at`` and ``content``. A registration
number identifies the same person across months. Duplicate numbers within a month are resolved by
keeping the most recently published row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import parse_time
from quayside.operators.changes import pair_old_and_new, classify_changes
from quayside.operators.groups import collapse_consecutive_runs, latest_per_key
from quayside.runtime import staged
from quayside.sinks.exports import parquet_export
from quayside.sources.workbooks import bind_text, read_sheet_rows

# Sheet names consist of one of these prefixes followed by the month as yyyyMM.
AUDITOR_SHEET = "REG_AUDITOR_"
LIQUIDATOR_SHEET = "LIQUIDATOR_"

# Column types for each sheet, in the usual column order.
AUDITOR_TYPES = {
    "REGISTER_NAME": "string",
    "AUD_NUM": "bigint",
    "AUD_NAME": "string",
    "AUD_START_DT": "timestamp_ntz",
    "AUD_STATUS": "string",
    "AUD_SUSP_DT": "timestamp_ntz",
    "AUD_ADD_LOCAL": "string",
    "AUD_ADD_STATE": "string",
    "AUD_ADD_PCODE": "string",
}
LIQUIDATOR_TYPES = {
    "REGISTER_NAME": "string",
    "LIQ_NUM": "string",
    "OFF_LIQ_NUM": "string",
    "LIQ_NAME": "string",
    "LIQ_START_DT": "timestamp_ntz",
    "OFF_LIQ_START_DT": "timestamp_ntz",
    "LIQ_STATUS": "string",
    "LIQ_SUSP_DT": "timestamp_ntz",
    "LIQ_ADD_LOCAL": "string",
    "LIQ_ADD_STATE": "string",
    "LIQ_ADD_PCODE": "string",
    "LIQ_ADD_COUNTRY": "string",
    "LIQ_FIRM": "string",
}

# Formats for parsing numbers and dates that are stored as text.
FORMATS = {
    "AUD_NUM": "[0-9]{1,18}",
    **{
        name: "dd/MM/yyyy"
        for name in AUDITOR_TYPES | LIQUIDATOR_TYPES
        if name.endswith("_DT")
    },
}

_PUBLICATION_ORDER = ["published_at", "workbook_id", "sheet_row"]


def diff_liquidators(workbooks: DataFrame, old_month: str, new_month: str) -> DataFrame:
    """Return liquidators added, removed or changed (status, firm, locality) between two months."""
    old_sheet = LIQUIDATOR_SHEET + old_month
    new_sheet = LIQUIDATOR_SHEET + new_month
    tracked_cols = {
        "LIQ_STATUS": "status",
        "LIQ_FIRM": "firm",
        "LIQ_ADD_LOCAL": "local",
    }
    rows = bind_text(
        read_sheet_rows(workbooks, f"{old_sheet}|{new_sheet}"),
        ["LIQ_NUM", *tracked_cols],
    )
    paired = pair_old_and_new(
        rows.dropna(subset="LIQ_NUM"),
        ["LIQ_NUM"],
        list(tracked_cols),
        _PUBLICATION_ORDER,
        in_old=F.col("sheet_name") == old_sheet,
        in_new=F.col("sheet_name") == new_sheet,
    )
    value_cols = [
        F.col(side)[name].alias(f"{side}_{label}")
        for name, label in tracked_cols.items()
        for side in ("old", "new")
    ]
    return classify_changes(paired).select(
        F.col("LIQ_NUM").alias("liq_num"), "change", *value_cols
    )


def write_status_history(workbooks: DataFrame, folder: str) -> DataFrame:
    """Write one row per registration number and period of consecutive months with the same status.

    ``is_current`` is true if the period ends in the register's latest month.
    """
    sheets = read_sheet_rows(
        workbooks, f"(?:{AUDITOR_SHEET}|{LIQUIDATOR_SHEET})[0-9]{{6}}"
    )
    is_auditor = F.col("sheet_name").startswith(AUDITOR_SHEET)
    entries = bind_text(
        sheets, ["AUD_NUM", "AUD_STATUS", "LIQ_NUM", "LIQ_STATUS"]
    ).select(
        F.when(is_auditor, "auditor").otherwise("liquidator").alias("register"),
        F.when(is_auditor, F.col("AUD_NUM"))
        .otherwise(F.col("LIQ_NUM"))
        .alias("reg_number"),
        parse_time(F.right("sheet_name", F.lit(6)), "yyyyMM")
        .cast("date")
        .alias("month"),
        F.when(is_auditor, F.col("AUD_STATUS"))
        .otherwise(F.col("LIQ_STATUS"))
        .alias("status"),
        *_PUBLICATION_ORDER,
    )
    with staged(entries.dropna(subset=["reg_number", "month"])) as valid_entries:
        monthly = (
            latest_per_key(
                valid_entries, ["register", "reg_number", "month"], _PUBLICATION_ORDER
            )
            .drop(*_PUBLICATION_ORDER)
            .withColumn("month_no", F.year("month") * 12 + F.month("month"))
        )
        # Safe to broadcast: there are only two registers, so this has at most two rows.
        latest_months = valid_entries.groupBy("register").agg(
            F.max("month").alias("newest_month")
        )
        periods = collapse_consecutive_runs(
            monthly, ["register", "reg_number", "status"], "month_no"
        )
        history = periods.join(F.broadcast(latest_months), "register").select(
            "register",
            "reg_number",
            F.col("first.month").alias("first_month"),
            F.col("last.month").alias("last_month"),
            "status",
            (F.col("last.month") == F.col("newest_month")).alias("is_current"),
        )
        return parquet_export(history, folder)
