"""Test helpers for building small inputs and comparing results."""

import io
import uuid
import warnings
import zipfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from string import ascii_uppercase
from unittest.mock import patch
from xml.sax.saxutils import escape

import duckdb
import pytest
from pyspark import TaskContext

from quayside.runtime import create_local_df
from quayside.storage import paths

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def create_df(spark, schema, *rows):
    return create_local_df(spark, rows, schema)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def run_sql(data_dir, sql):
    """Query the Parquet tables in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns, f"{df.columns} is not {expected_columns}"
    assert_rows(df, expected_rows)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    return scala_context.statusStore().executorList(True).head().totalShuffleWrite()


@contextmanager
def writing_stages(spark):
    """Yield a list, populated on exit with metrics for each stage in the block that wrote rows."""
    output_stages = []
    with all_stages(spark) as stages:
        yield output_stages
    output_stages.extend(stage for stage in stages if stage.outputRecords())


@contextmanager
def all_stages(spark):
    """Yield a list, populated on exit with metrics for each stage in the block."""
    scala_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    stages = []
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield stages
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    scala_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, scala_context.statusTracker().getJobIdsForTag(job_tag)
    )
    last_attempts = map(
        scala_context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages.extend(last_attempts)


@contextmanager
def stop_before(control_file):
    """Inject a failure just before a matching control file is created and assert it is raised."""
    original_create_json = paths.create_json

    def create_json_or_fail(spark, path, value):
        if control_file in path:
            raise InterruptedError("stopped by the test")
        original_create_json(spark, path, value)

    with patch.object(paths, "create_json", create_json_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped by the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def make_zip(*entries, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) entries, allowing duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"):
        with zipfile.ZipFile(buffer, "w", compression) as archive:
            for name, content in entries:
                archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(sheets, date1904=False, shared=""):
    """Build an XLSX workbook from a mapping of sheet names to rows of values or raw row XML.

    Strings are stored inline and ``None`` omits the cell. ``shared`` is the shared strings XML.
    Sheet files are numbered in reverse, so readers must resolve them through the relationships.
    """
    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="link{i}"/>' for i, name in enumerate(sheets)
    )
    relationships = [
        (f"link{i}", "worksheet", path) for i, path in enumerate(sheet_paths.values())
    ]
    return make_zip(
        (
            "_rels/.rels",
            _build_relationships_xml([("main", "officeDocument", "xl/workbook.xml")]),
        ),
        (
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
        ),
        (
            "xl/_rels/workbook.xml.rels",
            _build_relationships_xml(
                [*relationships, ("s", "sharedStrings", "sharedStrings.xml")]
            ),
        ),
        ("xl/sharedStrings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>'),
        *(
            (f"xl/{sheet_paths[name]}", _build_sheet_xml(rows))
            for name, rows in sheets.items()
        ),
    )


def _build_relationships_xml(relationships):
    elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def _build_sheet_xml(rows):
    if not isinstance(rows, str):
        rows = "".join(
            _build_row_xml(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
    return (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
    )


def _build_row_xml(row_number, values):
    cells_xml = "".join(
        _build_cell_xml(f"{column_letter}{row_number}", value)
        for column_letter, value in zip(ascii_uppercase, values)
    )
    return f'<row r="{row_number}">{cells_xml}</row>'


def _build_cell_xml(cell_ref, value):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{cell_ref}"><v>{value}</v></c>'
