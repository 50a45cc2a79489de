"""Tests for SQLite, JDBC (using Spark's embedded Derby engine) and Parquet dump databases."""

import sqlite3
import uuid
from contextlib import closing
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from quayside.operators.incremental import incremental_filter
from quayside.plans import database_exports
from quayside.plans.database_exports import (
    export_snapshot,
    ingest_by_catalog,
    ingest_by_config,
)
from quayside.plans.table_loads import (
    extract_increment,
    incremental_append,
    load_by_config,
    load_full_table,
)
from quayside.sinks.exports import csv_export, read_csv_export
from quayside.sinks.jdbc import JdbcTable
from quayside.sinks.table import StoredTable
from quayside.sources.database import (
    build_cursor_predicate,
    db_query_scan,
    db_table_scan,
)
from quayside.sources.jdbc import JdbcDatabase
from quayside.sources.parquet import ParquetDatabase
from quayside.sources.sqlite import SqliteDatabase
from tests.support import assert_rows, create_df, get_query_plan

RUN_DATE = date(2025, 12, 8)
SCHEMA = "Id bigint, Rep bigint, Name string, Paid decimal(10,2), At timestamp_ntz"
ROWS = [
    (1, None, " 007\r\n", Decimal("0.99"), datetime(2025, 1, 1, 0, 0, 0, 1)),
    (2, -4, "", Decimal("3.00"), datetime(2025, 1, 2)),
    (3, 0, None, None, None),
    (4, 0, 'é "x"', Decimal("-1.10"), datetime(2025, 1, 3)),
    (1000, 4, "NULL", None, datetime(2025, 1, 4)),
]
DDL = [
    """CREATE TABLE "Order Lines" ("Id" BIGINT PRIMARY KEY, "Rep" BIGINT, "Name" VARCHAR(40),
                                   "Paid" NUMERIC(10,2), "At" TIMESTAMP)""",
    'CREATE TABLE "empty" ("a" INTEGER, "b" VARCHAR(5))',
    'CREATE VIEW "names" AS SELECT "Name" FROM "Order Lines"',
]


def run_sqlite_script(path, script):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)


@pytest.fixture
def sqlite(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "shop.db")) as connection, connection:
        connection.executescript(";".join([*DDL, "ANALYZE"]))
        serialized_rows = [[v and str(v) for v in row] for row in ROWS]
        connection.executemany(
            'INSERT INTO "Order Lines" VALUES (?, ?, ?, ?, ?)', serialized_rows
        )
    return SqliteDatabase(spark, str(tmp_path / "shop.db"))


@pytest.fixture
def derby(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = JdbcDatabase(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    database.execute(*DDL)
    # Spark's Derby dialect can only write null strings to the column type it creates itself.
    JdbcTable(database, "Order Lines").append(create_df(spark, SCHEMA, *ROWS))
    return database


@pytest.fixture
def dump(spark, tmp_path):
    create_df(spark, SCHEMA, *ROWS).write.parquet(str(tmp_path / "Order Lines.parquet"))
    create_df(spark, "a int, b string").write.parquet(str(tmp_path / "empty.parquet"))
    return ParquetDatabase(spark, str(tmp_path))


@pytest.fixture(params=["sqlite", "derby", "dump"])
def database(request):
    return request.getfixturevalue(request.param)


def test_table_scan_returns_each_row_once_for_any_partitioning(spark, database):
    splits = [
        {},
        {"split_by": "Rep", "partitions": 4},
        {"split_by": "Id", "borders": [3, 1, 3]},
    ]
    for split_options in [*splits, {"split_by": "At", "partitions": 3}]:
        df = db_table_scan(database, "Order Lines", **split_options)
        assert df.dtypes == create_df(spark, SCHEMA).dtypes
        assert df.rdd.getNumPartitions() > 1
        assert_rows(df, ROWS)
    assert_rows(db_table_scan(database, "empty", split_by="a"), [])
    with pytest.raises(TypeError, match="not numeric"):
        db_table_scan(database, "Order Lines", split_by="Name")


def test_query_scan_runs_at_source_and_supports_partitioning(database):
    name = database.quote("Name")
    rep = database.quote("Rep")
    sql = f"SELECT {name}, {rep} FROM {database.relation('Order Lines')} WHERE {name} <> '{{x}}'"
    expected = [(name, rep) for _, rep, name, _, _ in ROWS if name is not None]
    for suffix in ("", ";\n", " -- all but one"):
        assert_rows(db_query_scan(database, sql + suffix), expected)
    assert_rows(db_query_scan(database, sql, split_by="Rep", partitions=3), expected)


def test_catalog_export_skips_views_and_system_tables(spark, database, root):
    manifest_df = ingest_by_catalog(database, root, RUN_DATE)
    assert_rows(
        manifest_df.select("table_name", "n_rows", "n_nulls", "n_chars"),
        [("Order Lines", 5, 5, 15), ("empty", 0, 0, 0)],
    )
    output_dir = f"{root}/destination/metadata_driven/2025-12-08__Order Lines.csv"
    assert_rows(
        read_csv_export(spark, output_dir, create_df(spark, SCHEMA).schema), ROWS
    )


def test_config_export_reports_missing_tables_and_preserves_other_run_dates(
    spark, sqlite, tmp_path, root
):
    config = tmp_path / "export.yml"
    config.write_text(
        "source:\n  database:\n    host: ${folder}/shop\n    db_type: sqlite\n"
        "  table:\n    - absent\n    - empty\n"
    )
    for run_date in (RUN_DATE.replace(day=7), RUN_DATE, RUN_DATE):
        manifest_df = ingest_by_config(
            spark, config, root, run_date, {"folder": str(tmp_path)}
        )
    assert_rows(
        manifest_df.select("table_name", "status"),
        [("absent", "missing"), ("empty", "exported")],
    )
    outputs = sorted(
        path.name for path in Path(root, "destination/config_driven").iterdir()
    )
    assert outputs == ["2025-12-07__empty.csv", "2025-12-08__empty.csv"]


def test_sqlite_infers_undeclared_column_types_from_values(sqlite, tmp_path):
    run_sqlite_script(
        tmp_path / "shop.db",
        """CREATE TABLE loose (k PRIMARY KEY, real, raw BLOB, mixed, none) WITHOUT ROWID;
           INSERT INTO loose VALUES (1, 1, x'00ff', 1, NULL), (2, 0.1 + 0.2, NULL, 'a', NULL)""",
    )
    expected = [(1, 1.0, b"\x00\xff", "1", None), (2, 0.1 + 0.2, None, "a", None)]
    assert_rows(sqlite.table("loose"), expected)
    assert_rows(sqlite.query("SELECT count(*) AS n FROM loose"), [(2,)])


def test_scans_use_predicate_pushdown_and_column_pruning(derby, dump, capsys):
    filtered_df = incremental_filter(
        db_table_scan(derby, "Order Lines"), "Id", 3
    ).select("Name")
    plan = get_query_plan(filtered_df, capsys)
    assert "*GreaterThan(Id,3)" in plan and "ReadSchema: struct<Name:string>" in plan
    projected_df = db_query_scan(dump, "SELECT Name FROM `Order Lines`")
    assert "ReadSchema: struct<Name:string>" in get_query_plan(projected_df, capsys)


def test_incremental_and_full_loads_between_jdbc_tables(spark, derby):
    derby.execute('CREATE SCHEMA "lake"')
    target = JdbcTable(derby, "copy", schema="lake")
    source_df = db_table_scan(derby, "Order Lines")
    assert incremental_append(source_df.filter("Id IN (1, 3)"), target, "At") == (
        None,
        2,
    )
    assert incremental_append(source_df, target, "At") == (ROWS[0][4], 3)
    assert incremental_append(source_df, target, "At", keys=["Id"]).n_written == 0
    assert_rows(target.read(), ROWS)
    assert load_full_table(derby, "Order Lines", target) == 5
    assert_rows(db_table_scan(derby, "copy", "lake"), ROWS)
    assert derby.catalog("lake") == ["copy"]


def test_load_by_config_writes_to_another_database(
    spark, sqlite, derby, tmp_path, root
):
    entry = {
        "name": "Order Lines",
        "destination": "lines",
        "mode": "incremental",
        "cursor": "Id",
    }
    config = {
        "source": {
            "database": {"db_type": "sqlite", "host": f"{tmp_path}/shop"},
            "table": [entry],
        },
        "destination": {"database": {"db_type": "jdbc", "host": derby.options["url"]}},
    }
    assert load_by_config(spark, config, root) == [("lines", None, 5, 5)]
    assert load_by_config(spark, config, root) == [("lines", 1000, 0, 5)]
    assert_rows(derby.table("lines"), ROWS)


def test_new_jdbc_table_accepts_column_type_overrides(spark, derby):
    table = JdbcTable(derby, "short", column_types="Name VARCHAR(4)")
    table.append(create_df(spark, "Name string", ("a",), ("b",)))
    assert_rows(table.read().filter("Name = 'a'"), [("a",)])


def test_failed_load_leaves_jdbc_table_unchanged(spark, derby):
    table = JdbcTable(derby, "Order Lines")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.replace(create_df(spark, SCHEMA, ROWS[0], ROWS[0]))
    assert_rows(table.read(), ROWS)
    assert derby.catalog() == ["Order Lines", "empty"]


def test_snapshot_export_is_isolated_from_writes_before_first_read(
    spark, tmp_path, root, monkeypatch
):
    path, exports = tmp_path / "busy.db", {}
    run_sqlite_script(
        path,
        """CREATE TABLE invoice (id INTEGER, total INTEGER); INSERT INTO invoice VALUES (1, 10);
           CREATE TABLE line (id INTEGER, amount INTEGER); INSERT INTO line VALUES (1, 10)""",
    )

    def modify_source_and_export(df, output_dir):
        sale_sql = (
            "INSERT INTO line VALUES (2, 5); UPDATE invoice SET total = total + 5"
        )
        run_sqlite_script(path, f"{sale_sql}; DELETE FROM line WHERE id = 1")
        return exports.setdefault(Path(output_dir).stem, csv_export(df, output_dir))

    monkeypatch.setattr(database_exports, "csv_export", modify_source_and_export)
    keys = {"invoice": "id", "line": "id"}
    manifest_df = export_snapshot(SqliteDatabase(spark, str(path)), keys, root)
    assert_rows(manifest_df.drop("output"), [("invoice", 1, 1), ("line", 1, 1)])
    assert_rows(exports["invoice"].union(exports["line"]), [(1, 10), (1, 10)])


def test_parquet_snapshot_pins_files_and_unsupported_source_raises(
    spark, dump, derby, tmp_path, root
):
    with dump.snapshot() as snapshot:
        create_df(spark, SCHEMA, *ROWS).write.mode("append").parquet(
            f"{tmp_path}/Order Lines.parquet"
        )
        assert_rows(snapshot.table("Order Lines"), ROWS)
    with pytest.raises(NotImplementedError, match="one moment"):
        export_snapshot(derby, {"empty": "a"}, root)


def test_cursor_predicate_filters_by_watermark_at_source(database):
    for inclusive, expected in [(False, ROWS[3:]), (True, [ROWS[1], *ROWS[3:]])]:
        predicate = build_cursor_predicate(
            database, "At", datetime(2025, 1, 2), inclusive
        )
        assert_rows(db_table_scan(database, "Order Lines", where=predicate), expected)


def test_incremental_extract_balances_rows_across_range_partitions(
    spark, sqlite, tmp_path, root
):
    run_sqlite_script(
        tmp_path / "shop.db",
        """CREATE TABLE events (n INT, at TIMESTAMP);
           WITH RECURSIVE numbers(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM numbers LIMIT 1000)
           INSERT INTO events SELECT n, datetime(n * n * n, 'unixepoch') FROM numbers""",
    )
    table = StoredTable(spark, root)
    table.append(
        sqlite.table("events").filter("n <= 600").selectExpr("int(n) AS n", "at")
    )
    for n_new in (400, 0):
        result = extract_increment(
            sqlite, "events", "at", table, partitions=4, range_column="part"
        )
        assert result.n_written == n_new
    expected = [(n, (n - 501) // 100 if n > 600 else None) for n in range(1, 1001)]
    assert_rows(table.read().select("n", "part"), expected)
