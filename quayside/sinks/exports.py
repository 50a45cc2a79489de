"""Exports that are written in full on each run, overwriting the previous output."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from quayside.functions.columns import column, quoted
from quayside.runtime import create_writer
from quayside.storage import paths

# RFC 4180 quoting. Spark's defaults escape with a backslash, trim values, convert CRLF inside a
# value to LF and truncate timestamps to milliseconds.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}


class RoutedOutput(NamedTuple):
    """The accepted and quarantined rows of a load."""

    table: DataFrame
    quarantine: DataFrame


def csv_export(rows: DataFrame, folder: str) -> DataFrame:
    r"""Write a flat DataFrame as UTF-8 CSV files with headers and read it back.

    The round trip is lossless. Null is an empty field and an empty string is ``""``, so no value
    is reserved. Binary columns are Base64-encoded. In a single-column table, where null would be
    a blank line, null is ``\N`` and strings of that form are escaped with an extra backslash.
    """
    single_column = len(rows.columns) == 1
    encoded = {
        f.name: _encode(f, single_column)
        for f in rows.schema
        if _needs_encoding(f, single_column)
    }
    _overwrite_writer(rows.withColumns(encoded), folder).options(**_CSV_DIALECT).csv(
        folder
    )
    return read_csv_export(rows.sparkSession, folder, rows.schema)


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `csv_export`, failing on records that do not match ``schema``."""
    single_column = len(schema) == 1
    csv_fields = [
        StructField(f.name, StringType()) if _needs_encoding(f, single_column) else f
        for f in schema
    ]
    # The reader distinguishes "" from an empty field only if its null marker is not in the data.
    reader = spark.read.options(**_CSV_DIALECT, nullValue=uuid.uuid4().hex)
    df = reader.csv(
        paths.escape_glob(folder),
        StructType(csv_fields),
        multiLine=True,
        mode="FAILFAST",
    )
    return df.withColumns(
        {
            f.name: _decode(f, single_column)
            for f in schema
            if _needs_encoding(f, single_column)
        }
    )


def parquet_export(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    return _overwrite(rows, folder, partition_by, "static")


def write_report(report_df: DataFrame, root: str, name: str) -> None:
    """Write a report to ``<root>/reports/<name>``, rebalancing to avoid many small files."""
    parquet_export(
        report_df.hint("rebalance"),
        f"{root}/reports/{paths.sanitize_path_segment(name)}",
    )


def replace_partitions(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    return _overwrite(
        rows.hint("rebalance", *partition_by), folder, partition_by, "dynamic"
    )


def export_with_quarantine(
    rows: DataFrame, folder: str, is_rejected: Column
) -> RoutedOutput:
    """Write rows to ``route=table`` or ``route=quarantine`` under ``folder``.

    A single pass writes both, so each row goes to exactly one even if the source is changing.
    """
    route = F.when(is_rejected, "quarantine").otherwise("table")
    exported_df = parquet_export(rows.withColumn("route", route), folder, ["route"])
    return RoutedOutput(
        *(
            exported_df.filter(F.col("route") == name).drop("route")
            for name in RoutedOutput._fields
        )
    )


def _overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Check that ``folder`` is safe to overwrite and return a writer that emits ``_SUCCESS``."""
    paths.check_replaceable(rows.sparkSession, folder)
    writer = create_writer(rows).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    return writer.mode("overwrite")


def _overwrite(
    rows: DataFrame, folder: str, partition_by: Sequence[str], mode: str
) -> DataFrame:
    writer = _overwrite_writer(rows, folder).option("partitionOverwriteMode", mode)
    writer.parquet(folder, partitionBy=list(partition_by))
    exported_df = rows.sparkSession.read.schema(rows.schema).parquet(
        paths.escape_glob(folder)
    )
    return (
        exported_df.select(*map(quoted, rows.columns)) if partition_by else exported_df
    )


def _needs_encoding(field: StructField, single_column: bool) -> bool:
    return single_column or isinstance(field.dataType, BinaryType)


def _encode(field: StructField, single_column: bool) -> Column:
    value = column(field.name)
    text = (
        F.base64(value)
        if isinstance(field.dataType, BinaryType)
        else value.cast("string")
    )
    if single_column:
        return F.coalesce(F.regexp_replace(text, r"\A\\+N\z", r"\\$0"), F.lit(r"\N"))
    return text


def _decode(field: StructField, single_column: bool) -> Column:
    text = column(field.name)
    if single_column:
        text = F.when(text != r"\N", F.regexp_replace(text, r"\A\\(\\+N)\z", "$1"))
    return (
        F.unbase64(text)
        if isinstance(field.dataType, BinaryType)
        else text.cast(field.dataType)
    )
