"""Helpers for column names, typed literals and common expressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import count
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType


def quoted(name: str) -> str:
    """Quote an identifier so that Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, including any dots and spaces."""
    return F.col(quoted(name))


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Add numeric suffixes to duplicate names, comparing case-insensitively as Spark does."""
    seen = {}
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def unique_column_name(existing_names: Sequence[str], base_name: str) -> str:
    """Return a temporary column name that does not collide with ``existing_names``."""
    return deduplicate_names([*existing_names, base_name])[-1]


def literal(value: Any, data_type: DataType) -> Column:
    """Return a typed literal. TIMESTAMP_NTZ values are unaffected by the system time zone."""
    if isinstance(value, datetime) and isinstance(data_type, TimestampNTZType):
        value = value.isoformat()
    return F.lit(value).cast(data_type)


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, however often it is referenced downstream.

    Catalyst inlines projected expressions during predicate pushdown, but a generator acts as an
    optimization barrier. Use at the top level of a ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expression))


def first_match(
    rules: Sequence[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    (label, condition), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def total(counts: Sequence[Column]) -> Column:
    """Sum count columns row-wise, returning 0 for an empty sequence."""
    return reduce(add, counts, F.lit(0).cast("bigint"))
