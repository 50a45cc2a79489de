"""A JDBC table sink for full and incremental loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter

from quayside.operators.incremental import HighWaterMark
from quayside.runtime import materialize_with_count
from quayside.sources.jdbc import JdbcDatabase


class JdbcTable:
    """The database counterpart of `StoredTable`. Write methods return a row count.

    Spark commits each partition separately, and a retried task inserts duplicate rows. Rows are
    therefore written to a staging table, validated by row count, and then published in a single
    transaction. ``column_types`` overrides the database types, as in ``"note VARCHAR(4000)"``.
    """

    def __init__(
        self,
        database: JdbcDatabase,
        name: str,
        schema: str | None = None,
        column_types: str | None = None,
    ):
        self._database = database
        self._name = name
        self._schema = schema
        self._options = {"createTableColumnTypes": column_types} if column_types else {}
        self._relation = database.relation(name, schema)

    @property
    def exists(self) -> bool:
        return self._database.has_table(self._name, self._schema)

    def read(self) -> DataFrame:
        return self._database.table(self._name, self._schema)

    def mark(self, cursor: str) -> HighWaterMark:
        """Compute the high-water mark in the database, since Spark would fetch every row."""
        if not self.exists:
            return HighWaterMark()
        max_expr = f"MAX({self._database.quote(cursor)})"
        sql = f"SELECT {max_expr} AS mark, COUNT(*) AS n_rows FROM {self._relation}"
        value, n_rows = self._database.query(sql).first()
        return HighWaterMark(value, n_rows > 0)

    def append(self, df: DataFrame) -> int:
        return self._publish(df, [])

    def advance(self, df: DataFrame, cursor: str) -> int:
        return self.append(df)

    def replace(self, df: DataFrame) -> int:
        return self._publish(df, [f"DELETE FROM {self._relation}"])

    def _publish(self, df: DataFrame, pre_statements: list[str]) -> int:
        database = self._database
        if not self.exists:
            self._writer(df.limit(0), self._relation).save()
        staging_table = database.relation(
            f"staging_{uuid.uuid4().hex[:16]}", self._schema
        )
        columns = ", ".join(map(database.quote, df.columns))
        df, n_rows = materialize_with_count(df)
        self._writer(df.limit(0), staging_table).save()
        try:
            self._writer(df, staging_table).mode("append").save()
            (n_staged,) = database.query(
                f"SELECT COUNT(*) AS n_rows FROM {staging_table}"
            ).first()
            if n_staged != n_rows:
                raise RuntimeError(
                    f"staged {n_staged} rows, not {n_rows}; run the load again"
                )
            insert_sql = f"INSERT INTO {self._relation} ({columns}) SELECT {columns} FROM {staging_table}"
            database.execute(*pre_statements, insert_sql)
        finally:
            database.execute(f"DROP TABLE {staging_table}")
        return n_rows

    def _writer(self, df: DataFrame, relation: str) -> DataFrameWriter:
        options = {**self._database.options, **self._options, "dbtable": relation}
        return (
            df.coalesce(self._database.connections)
            .write.format("jdbc")
            .options(**options)
        )
