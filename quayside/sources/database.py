"""The source database interface and range-partitioned parallel reads."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta
from itertools import pairwise
from numbers import Number
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

SPLIT_TYPES = (NumericType, DateType, TimestampNTZType, TimestampType)


class Database(ABC):
    """A source database. Names must match exactly; column names and types come from the source.

    ``ranges`` are SQL predicates that together select every row exactly once. Each is read
    separately.
    """

    spark: SparkSession
    # Default number of concurrent tasks per table, regardless of cluster size.
    connections: int = 16
    # Whether a query is read in parallel even without range predicates.
    splits_itself: bool = False

    @abstractmethod
    def catalog(self, schema: str | None = None) -> list[str]:
        """List the tables in the database's catalog, excluding views and system tables."""

    @abstractmethod
    def query(self, sql: str, ranges: Sequence[str] = ()) -> DataFrame:
        """Run a query on the source database and return its result."""

    def table(
        self, name: str, schema: str | None = None, ranges: Sequence[str] = ()
    ) -> DataFrame:
        return self.query(f"SELECT * FROM {self.relation(name, schema)}", ranges)

    def has_table(self, name: str, schema: str | None = None) -> bool:
        return name in self.catalog(schema)

    def split_column(self, name: str, schema: str | None = None) -> str | None:
        """Return the table's default partition column, or ``None`` to read it without ranges."""
        return None

    def snapshot(self) -> AbstractContextManager[Database]:
        """Open a consistent snapshot across all tables and readers, isolated from later writes."""
        raise NotImplementedError(
            f"{type(self).__name__} cannot hold one moment for many readers"
        )

    def literal(self, value: Number | date) -> str:
        """Format a number, date or timestamp as a SQL literal, using JDBC escapes by default."""
        if isinstance(value, date):
            return f"{{{'ts' if isinstance(value, datetime) else 'd'} '{value}'}}"
        return str(value)

    def quote(self, identifier: str) -> str:
        return '"' + identifier.replace('"', '""') + '"'

    def relation(self, name: str, schema: str | None = None) -> str:
        """Return the quoted, optionally schema-qualified table name for use in `query`."""
        return (
            f"{self.quote(schema)}.{self.quote(name)}" if schema else self.quote(name)
        )


def db_table_scan(
    database: Database,
    table: str,
    schema: str | None = None,
    split_by: str | None = None,
    partitions: int | None = None,
    borders: Sequence[Any] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Read a table, range-partitioned on ``split_by``, a numeric, date or timestamp column.

    Uses ``partitions`` ranges of roughly equal size, one per connection by default, unless
    ``borders`` gives their upper bounds. The SQL predicate ``where`` is pushed down to the database.
    """
    split_by = split_by or database.split_column(table, schema)
    ranges = []
    if split_by:
        if borders is None:
            relation = database.relation(table, schema)
            borders = compute_quantile_bounds(
                database, relation, split_by, partitions, where
            )
        ranges = build_range_predicates(database, database.quote(split_by), borders)
    return database.table(table, schema, _combine_predicates(where, ranges))


def db_query_scan(
    database: Database,
    sql: str,
    split_by: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a query on the source database, optionally range-partitioned on ``split_by``."""
    # The SQL is wrapped in a subquery, which a trailing semicolon or line comment would break.
    sql = sql.rstrip().removesuffix(";") + "\n"
    if split_by is None:
        return database.query(sql)
    borders = compute_quantile_bounds(database, f"({sql}) q", split_by, partitions)
    return database.query(
        sql, build_range_predicates(database, database.quote(split_by), borders)
    )


def build_cursor_predicate(
    database: Database, cursor: str, watermark: Any, inclusive: bool = False
) -> str | None:
    """Build a predicate for rows after a numeric, date or timestamp watermark; else ``None``."""
    if not isinstance(watermark, (Number, date)):
        return None
    if inclusive and isinstance(watermark, datetime):
        # Equal timestamps may be formatted differently when they are stored as text.
        watermark = watermark - timedelta(microseconds=1)
        inclusive = False
    return f"{database.quote(cursor)} {'>=' if inclusive else '>'} {database.literal(watermark)}"


def compute_quantile_bounds(
    database: Database,
    relation: str,
    split_by: str,
    partitions: int | None = None,
    where: str | None = None,
) -> list[Any]:
    """Compute balanced partition bounds for the rows matching ``where``, despite gaps and skew.

    The bounds are approximate quantiles of ``split_by``, which is scanned in equal-width ranges.
    """
    key, partitions = database.quote(split_by), partitions or database.connections
    from_clause = f"FROM {relation} WHERE {where}" if where else f"FROM {relation}"
    values = database.query(f"SELECT {key} {from_clause}")
    data_type = values.schema[0].dataType
    if not isinstance(data_type, SPLIT_TYPES):
        raise TypeError(
            f"cannot split by {split_by}: it is not numeric, a date or a time"
        )
    if partitions < 2:
        return []
    if not database.splits_itself:
        min_max_df = database.query(
            f"SELECT MIN({key}) AS low, MAX({key}) AS high {from_clause}"
        )
        low, high = min_max_df.select(
            F.col("low").cast(data_type), F.col("high").cast(data_type)
        ).first()
        if low == high:
            return []
        uniform_ranges = build_range_predicates(
            database, key, compute_uniform_bounds(low, high, partitions)
        )
        values = database.query(f"SELECT {key} {from_clause}", uniform_ranges)
    probabilities = [index / partitions for index in range(1, partitions)]
    (borders,) = (
        values.toDF("value").agg(F.percentile_approx("value", probabilities)).first()
    )
    return sorted(set(borders or []))


def build_range_predicates(
    database: Database, key: str, borders: Sequence[Any]
) -> list[str]:
    """Build one predicate per upper bound in ``borders``, plus one for values above the last.

    The outer ranges are unbounded and the first includes nulls, so every row matches exactly one.
    """
    borders = [database.literal(border) for border in sorted(set(borders))]
    if not borders:
        return []
    return [
        f"{key} <= {borders[0]} OR {key} IS NULL",
        *(f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(borders)),
        f"{key} > {borders[-1]}",
    ]


def compute_uniform_bounds(low: Any, high: Any, partitions: int) -> list[Any]:
    return [low + (high - low) * index // partitions for index in range(1, partitions)]


def _combine_predicates(where: str | None, ranges: list[str]) -> list[str]:
    if where is None:
        return ranges
    return [f"({where}) AND ({predicate})" for predicate in ranges] or [where]
