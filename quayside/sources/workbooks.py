"""Read sheets as tables from XLSX workbooks stored in a binary ``content`` column.

Row 1 of a sheet is the header. Columns may appear in any order, and a duplicate name resolves to
its first occurrence. Missing, empty and whitespace-only cells are blank and read as null. A data
row is any later row with a non-blank cell. Other input columns, such as a file ID, pass through.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from quayside.functions.columns import column, deduplicate_names, first_match
from quayside.functions.times import from_day_serial
from quayside.operators.convert import ColumnFormats, ColumnTypes, convert_text
from quayside.operators.expand import expand_rows
from quayside.runtime import materialize
from quayside.sources import xlsx

_RAW_ROW_COLUMNS = ("header", "texts", "is_number", "date1904", "error")


def workbook_sheet_scan(workbooks_df: DataFrame, sheet: str) -> DataFrame:
    """Read a sheet as strings, with all workbooks' columns ordered by most common position.

    Rows are materialized to discover the columns. If the columns are known, use `bind_text`.
    """
    raw_df = materialize(read_sheet_rows(workbooks_df, re.escape(sheet)))
    headers_df = raw_df.filter("sheet_row = 1").select(
        F.posexplode("header").alias("place", "name")
    )
    positions_df = (
        headers_df.dropna().groupBy("name").agg(F.mode("place", True).alias("place"))
    )
    names = [
        name
        for name, _ in positions_df.orderBy("place", "name").take(xlsx.MAX_COLUMNS + 1)
    ]
    if len(names) > xlsx.MAX_COLUMNS:
        raise ValueError(
            f"row 1 of {sheet} has too many different names to be a header"
        )
    passthrough_cols = [name for name in raw_df.columns if name not in _RAW_ROW_COLUMNS]
    text_df = raw_df.filter("sheet_row > 1").select(
        *passthrough_cols, *(_get_value_by_header("texts", name) for name in names)
    )
    return text_df.toDF(*deduplicate_names(passthrough_cols + names))


def workbook_typed_scan(
    workbooks_df: DataFrame,
    sheet: str,
    types: ColumnTypes,
    formats: ColumnFormats | None = None,
) -> DataFrame:
    """Read a sheet with an explicit schema. See `bind_typed`."""
    return bind_typed(read_sheet_rows(workbooks_df, re.escape(sheet)), types, formats)


def read_sheet_rows(workbooks_df: DataFrame, sheet_pattern: str = ".*") -> DataFrame:
    """Parse each workbook once into the raw rows used by the other functions in this module."""
    read_workbook = partial(xlsx.read_rows, sheet_pattern=sheet_pattern)
    return expand_rows(workbooks_df, ["content"], read_workbook, xlsx.ROW_DDL)


def bind_text(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the data rows with the given columns as strings. Missing columns are null."""
    text_cols = {name: _get_value_by_header("texts", name) for name in columns}
    return raw_df.filter("sheet_row > 1").withColumns(text_cols).drop(*_RAW_ROW_COLUMNS)


def bind_typed(
    raw_df: DataFrame, types: ColumnTypes, formats: ColumnFormats | None = None
) -> DataFrame:
    """Return typed data rows from the sheets that contain every declared column.

    Numbers in date or timestamp columns are Excel serial dates. Failed conversions yield null.
    """
    typed = {}
    for name, type_name in types.items():
        typed[name] = convert_text(column(name), type_name, (formats or {}).get(name))
        data_type = DataType.fromDDL(type_name)
        if isinstance(data_type, (DateType, TimestampNTZType, TimestampType)):
            serial_date = from_day_serial(
                column(name).try_cast("double"), F.col("date1904")
            )
            is_serial = _get_value_by_header("is_number", name)
            typed[name] = F.when(is_serial, serial_date.cast(data_type)).otherwise(
                typed[name]
            )
    valid_df = raw_df.filter(
        (F.col("sheet_row") > 1) & (F.size(_missing_columns(list(types))) == 0)
    )
    text_df = valid_df.withColumns(
        {name: _get_value_by_header("texts", name) for name in types}
    )
    return text_df.withColumns(typed).drop(*_RAW_ROW_COLUMNS)


def explode_sheet_cells(raw_df: DataFrame) -> DataFrame:
    """Return one row per non-blank data cell: ``column_no``, ``column_name`` and ``cell_text``."""
    return (
        raw_df.filter("sheet_row > 1")
        .select("*", F.posexplode("texts").alias("_place", "_text"))
        .dropna(subset="_text")
        .withColumns(
            {
                "column_no": F.col("_place") + 1,
                "column_name": F.get("header", "_place"),
                "cell_text": F.col("_text"),
            }
        )
        .drop(*_RAW_ROW_COLUMNS, "_place", "_text")
    )


def find_sheet_problems(raw_df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Report a ``problem`` for each unreadable workbook and each sheet missing required columns."""
    problem = F.concat(F.lit("unreadable: "), "error")
    if required:
        missing = F.nullif(F.array_join(_missing_columns(required), ", "), F.lit(""))
        problem = F.coalesce(problem, F.concat(F.lit("missing columns: "), missing))
    checked_df = raw_df.filter("sheet_row = 1 OR error IS NOT NULL").withColumn(
        "problem", problem
    )
    return checked_df.dropna(subset="problem").drop(*_RAW_ROW_COLUMNS, "sheet_row")


def build_sheet_inventory(
    raw_df: DataFrame, layouts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each sheet's row count (``n_rows``) and header validation status (``verdict``).

    ``layouts`` maps a sheet name prefix to the expected columns, in order.
    """
    group_cols = [
        name for name in raw_df.columns if name not in (*_RAW_ROW_COLUMNS, "sheet_row")
    ]
    expected = F.coalesce(
        *(
            F.when(F.col("sheet_name").startswith(prefix), F.lit(list(names)))
            for prefix, names in layouts.items()
        )
    )
    actual = F.array_compact("header")
    status = first_match(
        [
            ("unreadable", F.col("error").isNotNull()),
            ("other_sheet", expected.isNull()),
            ("missing_column", F.size(F.array_except(expected, actual)) > 0),
            ("extra_column", F.size(actual) > F.size(expected)),
            ("reordered", actual != expected),
        ],
        "ok",
    )
    n_rows = F.sum((F.col("sheet_row") > 1).cast("int")).alias("n_rows")
    sheets_df = raw_df.groupBy(*group_cols, "header", "error").agg(n_rows)
    return sheets_df.select(*group_cols, "n_rows", status.alias("verdict"))


def _get_value_by_header(array_col: str, name: str) -> Column:
    """Return the element of ``array_col`` at the position of ``name`` in the header."""
    return F.get(array_col, F.array_position("header", name).cast("int") - 1)


def _missing_columns(required: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(required)), "header")
