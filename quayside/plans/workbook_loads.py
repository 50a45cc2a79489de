"""Export and load sheets from multiple workbooks.

Unreadable workbooks are reported under ``<root>/reports/`` and never fail the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.convert import ColumnFormats, ColumnTypes, convert_types
from quayside.runtime import staged
from quayside.sinks.exports import (
    RoutedOutput,
    csv_export,
    export_with_quarantine,
    parquet_export,
    write_report,
)
from quayside.sources.workbooks import (
    bind_text,
    bind_typed,
    explode_sheet_cells,
    find_sheet_problems,
    read_sheet_rows,
)
from quayside.storage.paths import sanitize_path_segment


def export_converted_sheet(
    workbooks: DataFrame,
    sheet: str,
    types: ColumnTypes,
    root: str,
    formats: ColumnFormats | None = None,
) -> DataFrame:
    """Read a sheet as text, convert its types and export it to ``destination/excel/<sheet>.csv``.

    Missing columns and values that fail conversion become null; no rows are dropped.
    """
    with _read_and_report(workbooks, re.escape(sheet), root, report=sheet) as rows_df:
        converted_df = convert_types(
            bind_text(rows_df, list(types)), types, formats, on_error="null"
        )
        return csv_export(converted_df, _export_folder(root, sheet))


def export_declared_sheet(
    workbooks: DataFrame,
    sheet: str,
    types: ColumnTypes,
    root: str,
    formats: ColumnFormats | None = None,
) -> DataFrame:
    """Read a sheet with an explicit schema and export it to ``destination/excel/<sheet>.csv``.

    If the header is missing a declared column, the entire sheet is rejected and reported.
    """
    with _read_and_report(
        workbooks, re.escape(sheet), root, report=sheet, required=list(types)
    ) as rows_df:
        return csv_export(
            bind_typed(rows_df, types, formats), _export_folder(root, sheet)
        )


def load_converted_sheets(
    workbooks: DataFrame,
    sheet_pattern: str,
    types: ColumnTypes,
    root: str,
    table_name: str,
    formats: ColumnFormats | None = None,
) -> RoutedOutput:
    """Load all matching sheets, quarantining rows that fail type conversion.

    The ``rejects`` column of a quarantined row lists its invalid cells with their raw values.
    """
    with _read_and_report(workbooks, sheet_pattern, root, report=table_name) as rows_df:
        converted_df = convert_types(
            bind_text(rows_df, list(types)), types, formats, on_error="report"
        )
        return export_with_quarantine(
            converted_df, _table_folder(root, table_name), F.size("rejects") > 0
        )


def load_cells(workbooks: DataFrame, root: str, table_name: str = "cells") -> DataFrame:
    """Load all sheets, regardless of schema, into one table with a row per non-blank cell."""
    with _read_and_report(workbooks, ".*", root, report=table_name) as rows_df:
        return parquet_export(
            explode_sheet_cells(rows_df), _table_folder(root, table_name)
        )


def load_rows(
    workbooks: DataFrame, sheet_names: Sequence[str], root: str, table_name: str
) -> DataFrame:
    """Load the given sheets' data rows, regardless of schema, as ``header`` and ``texts``."""
    with _read_and_report(
        workbooks, "|".join(map(re.escape, sheet_names)), root, report=table_name
    ) as rows_df:
        return parquet_export(
            rows_df.filter("sheet_row > 1").drop("error"),
            _table_folder(root, table_name),
        )


@contextmanager
def _read_and_report(
    workbooks: DataFrame,
    sheet_pattern: str,
    root: str,
    report: str,
    required: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Read each workbook once, write the error report and yield the staged rows."""
    with staged(read_sheet_rows(workbooks, sheet_pattern)) as rows_df:
        write_report(find_sheet_problems(rows_df, required), root, report)
        yield rows_df


def _export_folder(root: str, sheet: str) -> str:
    return f"{root}/destination/excel/{sanitize_path_segment(sheet)}.csv"


def _table_folder(root: str, table_name: str) -> str:
    return f"{root}/destination/sheets/{sanitize_path_segment(table_name)}"
