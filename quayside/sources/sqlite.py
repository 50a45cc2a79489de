"""Read SQLite files. Spark has no built-in connector, so tasks read ranges with ``sqlite3``."""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from datetime import date, datetime
from numbers import Number
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.columns import column, quoted
from quayside.operators.expand import expand_rows
from quayside.runtime import scratch_folder
from quayside.sources.database import (
    Database,
    compute_uniform_bounds,
    build_range_predicates,
)
from quayside.storage import paths

# Maps declared SQLite column types to Spark types. The first match is used.
_DECLARED_TYPES = [
    (r"INT", "bigint"),
    (r"CHAR|CLOB|TEXT", "string"),
    (r"REAL|FLOA|DOUB", "double"),
    (r"BOOL", "boolean"),
    (r"DATETIME|TIMESTAMP", "timestamp_ntz"),
    (r"DATE", "date"),
    (r"(?:NUMERIC|DECIMAL) *(\([0-9, ]+\))", r"decimal\1"),
]
# Fallback for other columns: use the first Spark type that covers all their storage classes.
_STORED_TYPES = [
    ({"integer"}, "bigint"),
    ({"integer", "real"}, "double"),
    ({"blob"}, "binary"),
]
# Unlike a cast, quote() preserves full floating-point precision.
_AS_TEXT = "CASE typeof({0}) WHEN 'real' THEN quote({0}) ELSE CAST({0} AS TEXT) END"


class SqliteDatabase(Database):
    """A SQLite database opened read-only. Its path must be mounted on every executor.

    A value that does not match its column's declared type is handled like any failed Spark cast.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._uri = f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"

    def catalog(self, schema: str | None = None) -> list[str]:
        sql = "SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT GLOB 'sqlite_*'"
        with _connect(self._uri) as connection:
            return sorted(name for (name,) in connection.execute(sql))

    def table(
        self, name: str, schema: str | None = None, ranges: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, partitioning by rowid unless ``ranges`` is given."""
        relation = self.relation(name, schema)
        return self._read(relation, ranges or self._row_id_ranges(relation))

    def query(self, sql: str, ranges: Sequence[str] = ()) -> DataFrame:
        return self._read(f"({sql})", ranges)

    @contextmanager
    def snapshot(self) -> Iterator[Database]:
        """Yield a backup in the scratch folder, which must be mounted on every executor."""
        scratch_uri = paths.qualify_path(
            self.spark, scratch_folder(self.spark, "snapshot")
        )
        scheme, _, folder = scratch_uri.partition(":")
        if scheme != "file":
            raise NotImplementedError(
                "a SQLite snapshot needs a mounted spark.checkpoint.dir"
            )
        Path(folder).mkdir(parents=True)
        backup_path = Path(folder, "snapshot.db")
        try:
            with _connect(self._uri) as source, closing(
                sqlite3.connect(backup_path)
            ) as target:
                source.backup(target)
            yield SqliteDatabase(self.spark, str(backup_path))
        finally:
            backup_path.unlink(missing_ok=True)

    def literal(self, value: Number | date) -> str:
        """Format a value as a SQL literal.

        SQLite compares timestamps as text. Using all six fractional digits ensures that no other
        representation of the same timestamp sorts after the literal.
        """
        if isinstance(value, datetime):
            return f"'{value.isoformat(' ', 'microseconds')}'"
        return f"'{value}'" if isinstance(value, date) else str(value)

    def _read(self, relation: str, ranges: Sequence[str]) -> DataFrame:
        uri, types, ranges = (
            self._uri,
            self._column_types(relation),
            list(ranges) or ["1"],
        )
        # A column can mix storage classes, so read values as text and cast them in Spark.
        select_list = ", ".join(
            self.quote(name) if dtype == "binary" else _AS_TEXT.format(self.quote(name))
            for name, dtype in types.items()
        )

        def read_range(index: int) -> Iterator[tuple]:
            sql = f"SELECT {select_list} FROM {relation} WHERE {ranges[index]}"
            with _connect(uri) as connection:
                yield from connection.execute(sql)

        raw_fields = (
            f"{quoted(name)} {dtype if dtype == 'binary' else 'string'}"
            for name, dtype in types.items()
        )
        tasks_df = self.spark.range(len(ranges), numPartitions=len(ranges))
        raw_df = expand_rows(tasks_df, ["id"], read_range, ", ".join(raw_fields))
        return raw_df.withColumns(
            {name: column(name).cast(dtype) for name, dtype in types.items()}
        )

    def _column_types(self, relation: str) -> dict[str, str]:
        with _connect(self._uri) as connection:
            connection.execute(
                f"CREATE TEMP VIEW _described AS SELECT * FROM {relation}"
            )
            table_info = connection.execute(
                "SELECT name, type FROM pragma_table_info('_described')"
            )
            return {
                name: _declared_type(sqlite_type)
                or _infer_stored_type(connection, self.quote(name))
                for name, sqlite_type in table_info.fetchall()
            }

    def _row_id_ranges(self, relation: str) -> list[str]:
        subqueries = (
            f"(SELECT {agg}(_rowid_) FROM {relation})" for agg in ("MIN", "MAX")
        )
        bounds_sql = f"SELECT {', '.join(subqueries)}"
        low = high = None
        # WITHOUT ROWID tables have no rowid and are read as a single partition.
        with _connect(self._uri) as connection, suppress(sqlite3.OperationalError):
            low, high = connection.execute(bounds_sql).fetchone()
        if low is None:
            return []
        return build_range_predicates(
            self, "_rowid_", compute_uniform_bounds(low, high, self.connections)
        )


def _connect(uri: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(uri, uri=True))


def _declared_type(sqlite_type: str) -> str | None:
    for pattern, spark_type in _DECLARED_TYPES:
        if match := re.search(pattern, sqlite_type.upper()):
            return match.expand(spark_type)
    return None


def _infer_stored_type(connection: sqlite3.Connection, name: str) -> str:
    sql = f"SELECT DISTINCT typeof({name}) FROM _described WHERE {name} IS NOT NULL"
    classes = {storage_class for (storage_class,) in connection.execute(sql)}
    return next(
        (dtype for allowed, dtype in _STORED_TYPES if classes and classes <= allowed),
        "string",
    )
