"""Parse CSV files stored in a binary column, resolving columns from each file's own header."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once
from quayside.functions.csv_text import (
    RECORD_PATTERN,
    parse_header,
    split_fields,
    split_records,
    unquote,
)
from quayside.functions.text import BYTE_ORDER_MARK, decode_utf8

_COMPLETE_RECORD_PATTERN = re.compile(rf"({RECORD_PATTERN})\r?\n".encode())


def parse_csv_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each file's ``content`` into one row per record, with ``columns`` as strings.

    Columns are matched by trimmed, lowercased header name, using the first of any duplicates.
    Empty fields and missing columns are null. Each row also has ``record_no`` (1-based, excluding
    the header), the raw ``record``, and ``fits_header`` (whether its field count matches the
    header's).
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    positions = F.array(
        *(F.array_position("_header", name).cast("int") - 1 for name in columns)
    )
    records = _explode_records(_with_headers(files).withColumn("_places", positions))
    values = [
        F.nullif(unquote(F.get("_fields", F.col("_places")[index])), F.lit("")).alias(
            name
        )
        for index, name in enumerate(columns)
    ]
    return records.select(
        *passthrough_columns, "record_no", "record", "fits_header", *values
    )


def parse_csv_cells(files: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per cell, with ``column_name`` and ``value``.

    Records whose field count differs from the header's are dropped.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    deduplicated_header = F.transform(
        "_header",
        lambda name, index: F.when(
            F.array_position("_header", name) == index + 1, name
        ),
    )
    records = _explode_records(
        _with_headers(files).withColumn("_header", deduplicated_header)
    ).filter("fits_header")
    cells = records.select(
        *passthrough_columns, "record_no", F.inline(F.arrays_zip("_header", "_fields"))
    )
    return cells.dropna(subset="_header").select(
        *passthrough_columns,
        "record_no",
        F.col("_header").alias("column_name"),
        unquote(F.col("_fields")).alias("value"),
    )


def cut_at_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Split a chunked CSV file at record boundaries into smaller files that repeat the header.

    Yields ``(record_offset, content)`` pairs. A single-chunk file is passed through unparsed.
    """
    chunks = iter(chunks)
    buffer = next(chunks)
    header = b""
    record_offset = 0
    for chunk in chunks:
        if not header:
            header = _extract_header(buffer)
            buffer = buffer[len(header) :]
        end, n_records = _scan_complete_records(buffer) if header else (0, 0)
        if n_records:
            yield record_offset, header + buffer[:end]
        buffer = buffer[end:] + chunk
        record_offset = record_offset + n_records
    yield record_offset, header + buffer


def _extract_header(data: bytes) -> bytes:
    """Return the bytes through the end of the first record, or empty bytes if it is incomplete."""
    offset = len(BYTE_ORDER_MARK) if data.startswith(BYTE_ORDER_MARK) else 0
    while record := _COMPLETE_RECORD_PATTERN.match(data, offset):
        offset = record.end()
        if record[1]:
            return data[:offset]
    return b""


def _scan_complete_records(data: bytes) -> tuple[int, int]:
    """Return the end offset of the last complete record and the number of complete records."""
    if b'"' not in data:
        *lines, remainder = data.split(b"\n")
        return len(data) - len(remainder), len(lines) - lines.count(b"") - lines.count(
            b"\r"
        )
    end = n_records = 0
    while record := _COMPLETE_RECORD_PATTERN.match(data, end):
        end = record.end()
        n_records = n_records + bool(record[1])
    return end, n_records


def _with_headers(files: DataFrame) -> DataFrame:
    decoded = files.withColumn("_text", decode_utf8(F.col("content"))).drop("content")
    return decoded.withColumn("_header", parse_header(F.col("_text")))


def _explode_records(files: DataFrame) -> DataFrame:
    return (
        files.select(
            "*",
            F.posexplode(split_records(F.col("_text"))).alias("record_no", "record"),
        )
        .filter(F.col("record_no") > 0)
        .withColumn("_fields", evaluate_once(split_fields(F.col("record"))))
        .withColumns(
            {
                "record_no": F.col("record_no").cast("bigint"),
                "fits_header": F.size("_fields") == F.size("_header"),
            }
        )
    )
