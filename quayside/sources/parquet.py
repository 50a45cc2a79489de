"""Read tables from a folder of Parquet datasets, laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from datetime import date, datetime
from functools import reduce
from numbers import Number

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import quoted
from quayside.sources.database import Database
from quayside.storage import paths


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(paths.escape_glob(f"{folder}/{name}.parquet"))


class ParquetDatabase(Database):
    """A Parquet database dump, queried with Spark SQL.

    ``tables`` selects a subset of the folder's datasets. Pass a mapping to give them aliases,
    optionally schema-qualified: ``{"coffee.sales": "coffee_sales"}``. ``catalog`` names the
    dataset containing the dumped SQLite catalog (``object_name``, ``object_type``), if any.
    """

    splits_itself = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str] | Mapping[str, str] | None = None,
        catalog: str | None = None,
    ):
        if tables is None:
            entries = (
                name
                for name in paths.list_directory(spark, folder)
                if name.endswith(".parquet")
            )
            tables = [name.removesuffix(".parquet") for name in entries]
        self.spark = spark
        self._folder = folder
        self._catalog = catalog
        self._datasets = (
            tables if isinstance(tables, Mapping) else dict(zip(tables, tables))
        )
        self._pinned: dict[str, DataFrame] = {}

    def catalog(self, schema: str | None = None) -> list[str]:
        if self._catalog is None:
            name_parts = (name.rpartition(".") for name in self._datasets)
            return sorted(
                name for qualifier, _, name in name_parts if qualifier == (schema or "")
            )
        tables_df = read_dataset(self.spark, self._folder, self._catalog).filter(
            (F.col("object_type") == "table")
            & ~F.col("object_name").startswith("sqlite_")
        )
        return sorted({name for (name,) in tables_df.select("object_name").collect()})

    def has_table(self, name: str, schema: str | None = None) -> bool:
        return _qualified_name(name, schema) in self._datasets

    def table(
        self, name: str, schema: str | None = None, ranges: Sequence[str] = ()
    ) -> DataFrame:
        if not self.has_table(name, schema):
            raise LookupError(
                f"{self._folder} has no table {_qualified_name(name, schema)}"
            )
        dataset = self._datasets[_qualified_name(name, schema)]
        if dataset in self._pinned:
            return _union_ranges(self._pinned[dataset], ranges)
        return _union_ranges(read_dataset(self.spark, self._folder, dataset), ranges)

    def query(self, sql: str, ranges: Sequence[str] = ()) -> DataFrame:
        """Run a query with tables bound as CTEs, independent of the session's views."""
        referenced = [
            name
            for name in self._datasets
            if re.search(re.escape(name), sql, re.IGNORECASE)
        ]
        bindings = {
            f"table_{index}": self.table(name) for index, name in enumerate(referenced)
        }
        ctes = [
            f"{quoted(name)} AS (SELECT * FROM {{{key}}})"
            for name, key in zip(referenced, bindings)
        ]
        if ctes:
            escaped = sql.replace("{", "{{").replace("}", "}}")
            sql = f"WITH {', '.join(ctes)} SELECT * FROM ({escaped})"
        return _union_ranges(self.spark.sql(sql, **bindings), ranges)

    @contextmanager
    def snapshot(self) -> Iterator[Database]:
        """Pin each dataset's file listing. Files are listed twice to detect concurrent changes."""
        first, second = (
            {
                name: read_dataset(self.spark, self._folder, name)
                for name in self._datasets.values()
            }
            for _ in range(2)
        )
        if any(
            set(first[name].inputFiles()) != set(second[name].inputFiles())
            for name in first
        ):
            raise RuntimeError(f"{self._folder} changed while its files were listed")
        snapshot_db = copy(self)
        snapshot_db._pinned = first
        yield snapshot_db

    def literal(self, value: Number | date) -> str:
        if isinstance(value, date):
            return f"{'TIMESTAMP_NTZ' if isinstance(value, datetime) else 'DATE'} '{value}'"
        return str(value)

    def quote(self, identifier: str) -> str:
        return quoted(identifier)

    def relation(self, name: str, schema: str | None = None) -> str:
        return quoted(_qualified_name(name, schema))


def _qualified_name(name: str, schema: str | None) -> str:
    return f"{schema}.{name}" if schema else name


def _union_ranges(df: DataFrame, ranges: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.union, map(df.where, ranges)) if ranges else df
