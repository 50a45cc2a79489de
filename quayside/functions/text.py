"""Strict string helpers: only ASCII digits are accepted, and patterns must match whole values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

WHITESPACE = " \t\r\n"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def trim_whitespace(text: Column) -> Column:
    """Strip surrounding spaces, tabs and line breaks. Spark's ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole value matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast values that fully match ``pattern`` and return null for the rest."""
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8, stripping a leading BOM and replacing invalid bytes with U+FFFD."""
    has_bom = F.startswith(content, F.lit(BYTE_ORDER_MARK))
    body = F.when(
        has_bom, F.substr(content, F.lit(len(BYTE_ORDER_MARK) + 1))
    ).otherwise(content)
    return F.make_valid_utf8(body.cast("string"))


def fingerprint(content_column: str = "content") -> list[Column]:
    """Return ``n_bytes`` and the MD5 ``digest`` of a binary column, as object stores report them."""
    return [
        F.length(content_column).cast("bigint").alias("n_bytes"),
        F.md5(content_column).alias("digest"),
    ]
