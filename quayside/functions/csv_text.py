"""Parse CSV text stored in a column.

Spark's CSV reader takes file paths and assumes a shared header. Files from an archive or a bucket
table are column values, each with its own header, so they are parsed here instead.

Records end with LF or CRLF, and empty lines are skipped. A quoted field may contain commas, line
breaks and quotes escaped as ``""``. A quote inside an unquoted field is literal, and an unclosed
quoted field extends to the end of the file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import trim_whitespace

# All quantifiers are possessive to avoid backtracking and stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, starting with the header."""
    quote_aware_records = F.regexp_extract_all(
        text, F.lit(rf"({RECORD_PATTERN})(?:\r?\n|\z)"), 1
    )
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.array_remove(
        F.when(text.contains('"'), quote_aware_records).otherwise(lines), ""
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields. Use `unquote` to get a field's value."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    value = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), value).otherwise(field)


def parse_header(text: Column) -> Column:
    """Return the trimmed, lowercase column names from a file's first record."""
    first_record = F.regexp_extract(text, rf"\A(?:\r?\n)*+({RECORD_PATTERN})", 1)
    return F.transform(
        split_fields(first_record), lambda name: F.lower(trim_whitespace(unquote(name)))
    )
