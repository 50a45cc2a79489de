"""JDBC database sources, such as PostgreSQL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.database import SPLIT_TYPES, Database


class JdbcDatabase(Database):
    """A JDBC database. ``options`` are Spark JDBC options, such as ``user`` and ``password``.

    Spark pushes projections and filters down to the database. The JDBC driver JAR must be on the
    classpath of both the application and the executors.
    """

    def __init__(
        self, spark: SparkSession, url: str, connections: int = 16, **options: Any
    ):
        self.spark, self.connections = spark, connections
        # Without a fetch size, the PostgreSQL driver loads an entire partition into memory.
        defaults = {"url": url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        self.options = defaults | {name: str(value) for name, value in options.items()}

    def catalog(self, schema: str | None = None) -> list[str]:
        return sorted(
            name
            for name, table_type in self._relations(schema).items()
            if table_type == "TABLE"
        )

    def has_table(self, name: str, schema: str | None = None) -> bool:
        """Check whether a table exists. Unlike `catalog`, includes views and partitioned tables."""
        return name in self._relations(schema)

    def split_column(self, name: str, schema: str | None = None) -> str | None:
        """Choose a numeric, date or timestamp column to partition by.

        Prefers the leading primary key column, falling back to the table's first eligible column.
        """
        with closing(self._connect()) as connection:
            table_identifier = (
                connection.getCatalog(),
                schema or connection.getSchema(),
                name,
            )
            result_set = connection.getMetaData().getPrimaryKeys(*table_identifier)
            key_column = dict(
                _iter_result_set(result_set, "KEY_SEQ", "COLUMN_NAME")
            ).get("1")
        fields = self.table(name, schema).schema
        candidates = [
            field.name for field in fields if isinstance(field.dataType, SPLIT_TYPES)
        ]
        return key_column if key_column in candidates else next(iter(candidates), None)

    @contextmanager
    def snapshot(self) -> Iterator[Database]:
        """Export a transaction snapshot that every reader imports. PostgreSQL only."""
        if not self.options["url"].startswith("jdbc:postgresql:"):
            raise NotImplementedError(
                "only PostgreSQL can hold one moment for many JDBC readers"
            )
        begin_sql = "BEGIN ISOLATION LEVEL REPEATABLE READ READ ONLY"
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.execute(begin_sql)
            ((snapshot_id,),) = _iter_result_set(
                statement.executeQuery("SELECT pg_export_snapshot() AS name"), "name"
            )
            snapshot_options = {
                "sessionInitStatement": f"{begin_sql}; SET TRANSACTION SNAPSHOT '{snapshot_id}'"
            }
            yield JdbcDatabase(
                self.spark,
                connections=self.connections,
                **self.options | snapshot_options,
            )

    def table(
        self, name: str, schema: str | None = None, ranges: Sequence[str] = ()
    ) -> DataFrame:
        return self._read(self.relation(name, schema), ranges)

    def query(self, sql: str, ranges: Sequence[str] = ()) -> DataFrame:
        return self._read(f"({sql}) q", ranges)

    def quote(self, identifier: str) -> str:
        quote_char = (
            "`"
            if self.options["url"].startswith(("jdbc:mysql:", "jdbc:mariadb:"))
            else '"'
        )
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _relations(self, schema: str | None) -> dict[str, str]:
        with closing(self._connect()) as connection:
            schema = schema or connection.getSchema()
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), schema, "%", None
            )
            tables = _iter_result_set(
                result_set, "TABLE_SCHEM", "TABLE_NAME", "TABLE_TYPE"
            )
            return {
                name: table_type
                for table_schema, name, table_type in tables
                if table_schema == schema
            }

    def _read(self, relation: str, ranges: Sequence[str]) -> DataFrame:
        return self.spark.read.jdbc(
            self.options["url"],
            relation,
            predicates=list(ranges) or None,
            properties=self.options,
        )

    def _connect(self) -> Any:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.options)
        return java.sql.DriverManager.getConnection(self.options["url"], properties)


def _iter_result_set(result_set: Any, *columns: str) -> Iterator[tuple[str, ...]]:
    with closing(result_set):
        while result_set.next():
            yield tuple(result_set.getString(name) for name in columns)
