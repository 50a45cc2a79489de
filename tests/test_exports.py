import csv
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from tempfile import mkdtemp

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.sinks.exports import csv_export, export_with_quarantine, parquet_export
from quayside.storage.paths import sanitize_path_segment
from tests.odd_rows import DST_GAP_TIMESTAMP, EDGE_CASE_STRINGS
from tests.support import assert_rows, create_df

VALUE_STRATEGY = st.none() | st.text(
    st.sampled_from('aN ,"\\\r\n\t#\x00\ufeff '), max_size=6
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(VALUE_STRATEGY, VALUE_STRATEGY), min_size=100, max_size=200)
)
def test_csv_round_trips_arbitrary_strings(spark, tmp_path_factory, rows):
    output_dir = mkdtemp(dir=tmp_path_factory.getbasetemp())
    assert_rows(
        csv_export(create_df(spark, "a string, b string", *rows), output_dir), rows
    )


def test_csv_round_trips_atomic_types(spark, root):
    ddl = "t timestamp_ntz, z timestamp, d date, m decimal(38,9), f double, b boolean, raw binary"
    df = create_df(
        spark,
        ddl,
        (
            DST_GAP_TIMESTAMP,
            datetime(1880, 1, 1),
            date.min,
            Decimal("1e-9"),
            0.1 + 0.2,
            True,
            bytes(range(256)),
        ),
        (
            datetime.max,
            DST_GAP_TIMESTAMP,
            date.max,
            Decimal(-(10**27)),
            float("-inf"),
            False,
            b"",
        ),
        (datetime.min, *[None] * 6),
        (None,) * 7,
    )
    assert_rows(csv_export(df, root), df)


@pytest.mark.parametrize(
    ("kind", "values"), [("string", [*EDGE_CASE_STRINGS, "\\\\N"]), ("bigint", [1])]
)
def test_csv_round_trips_nulls_in_single_column_table(spark, root, kind, values):
    rows = [(value,) for value in (None, *values, None)]
    assert_rows(csv_export(create_df(spark, f"a {kind}", *rows), root), rows)


def test_csv_export_is_readable_by_standard_csv_parser(spark, root):
    csv_export(
        create_df(spark, "no int, text string", *enumerate(EDGE_CASE_STRINGS)).coalesce(
            1
        ),
        root,
    )
    (part_file,) = Path(root).glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [
            record["text"] for record in csv.DictReader(csv_file)
        ] == EDGE_CASE_STRINGS


def test_export_overwrites_previous_output_in_path_with_glob_characters(spark, root):
    output_dir = f"{root}/[a] *{{b}}.csv"
    csv_export(create_df(spark, "a int, b int", (1, 2), (3, 4)), output_dir)
    assert_rows(
        csv_export(create_df(spark, "a int, b int", (5, 6)), output_dir), [(5, 6)]
    )
    assert_rows(csv_export(create_df(spark, "a int, b int"), output_dir), [])


@pytest.mark.parametrize("export", [csv_export, parquet_export])
def test_export_does_not_overwrite_directory_with_unrelated_files(
    spark, tmp_path, export
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_parquet_export_limits_row_group_size_for_large_binary_values(spark, root):
    files_df = create_df(
        spark, "content binary", *((os.urandom(2 << 20),) for _ in range(30))
    )
    assert parquet_export(files_df.repartition(1), root).count() == 30
    (metadata,) = map(pq.read_metadata, Path(root).glob("*.parquet"))
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups))
        <= 12
    )


def test_each_row_is_routed_to_table_or_quarantine(spark, root):
    df = create_df(spark, "a int", (1,), (1,), (-1,), (None,))
    for _ in range(2):
        valid_df, quarantine_df = export_with_quarantine(df, root, F.col("a") < 0)
    assert_rows(valid_df, [(1,), (1,), (None,)])
    assert_rows(quarantine_df, [(-1,)])


def test_source_names_are_sanitized_to_single_path_segment():
    assert sanitize_path_segment("mailing list_é-1") == "mailing list_é-1"
    assert sanitize_path_segment("../a%2F") == "%2E%2E%2Fa%252F"
