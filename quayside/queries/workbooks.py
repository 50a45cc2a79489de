"""Queries that load and compare the register workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets import registers
from quayside.plans import workbook_loads
from quayside.queries import inputs
from quayside.runtime import scratch_folder
from quayside.sources.workbooks import (
    build_sheet_inventory,
    read_sheet_rows,
    workbook_sheet_scan,
)

LATEST_AUDITOR_SHEET = "REG_AUDITOR_202511"
LATEST_LIQUIDATOR_SHEET = "LIQUIDATOR_202510"


def auditor_sheet_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest auditor sheet from all workbooks as strings, without a fixed schema."""
    return workbook_sheet_scan(_files(spark, data_dir), LATEST_AUDITOR_SHEET).drop(
        "sheet_name"
    )


def auditor_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest auditor sheet from all workbooks, casting its columns after reading."""
    return workbook_loads.export_converted_sheet(
        _files(spark, data_dir),
        LATEST_AUDITOR_SHEET,
        registers.AUDITOR_TYPES,
        scratch_folder(spark, "auditors"),
        registers.FORMATS,
    ).drop("sheet_name")


def liquidator_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest liquidator sheet from all workbooks, read with its declared schema."""
    return workbook_loads.export_declared_sheet(
        _files(spark, data_dir),
        LATEST_LIQUIDATOR_SHEET,
        registers.LIQUIDATOR_TYPES,
        scratch_folder(spark, "liquidators"),
        registers.FORMATS,
    ).drop("sheet_name")


def workbook_cells_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every non-blank cell of every sheet as a string."""
    return workbook_loads.load_cells(
        _files(spark, data_dir), scratch_folder(spark, "cells")
    )


def convert_types_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all auditor sheets and list each cell that caused its row to be quarantined."""
    result = workbook_loads.load_converted_sheets(
        _files(spark, data_dir),
        f"{registers.AUDITOR_SHEET}.*",
        registers.AUDITOR_TYPES,
        scratch_folder(spark, "conversion"),
        "auditors",
        registers.FORMATS,
    )
    return result.quarantine.select(
        "workbook_id", "sheet_name", "sheet_row", F.inline("rejects")
    )


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sheet with its row count and header validation result."""
    expected_headers = {
        registers.AUDITOR_SHEET: list(registers.AUDITOR_TYPES),
        registers.LIQUIDATOR_SHEET: list(registers.LIQUIDATOR_TYPES),
    }
    return build_sheet_inventory(
        read_sheet_rows(_files(spark, data_dir)), expected_headers
    )


def liquidator_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in the liquidator register from September to October."""
    return registers.diff_liquidators(
        inputs.read_workbooks(spark, data_dir), "202509", "202510"
    )


def register_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status history of every auditor and liquidator."""
    path = f"{scratch_folder(spark, 'registers')}/status_history"
    return registers.write_status_history(inputs.read_workbooks(spark, data_dir), path)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_workbooks(spark, data_dir).select("workbook_id", "content")
