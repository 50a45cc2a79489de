from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quayside.functions.times import (
    from_day_serial,
    micros_between,
    parse_time,
    service_seconds,
)
from quayside.operators.convert import convert_text, convert_types
from quayside.sources.delimited import parse_csv_records
from tests import brute_force
from tests.support import assert_rows, create_df, get_query_plan


def assert_maps_values(spark, column_fn, expected, data_type="string"):
    df = create_df(spark, f"value {data_type}", *((value,) for value in expected))
    assert_rows(df.select("value", column_fn(F.col("value"))), expected.items())


def test_parse_time_requires_valid_date_in_exact_format(spark):
    invalid = [
        "31/02/2011",
        "7/4/98",
        "2014-03-09",
        "01/01/0000",
        "01/01/2020\n",
        "01/01/+202",
        None,
    ]
    expected = {"29/02/2024": datetime(2024, 2, 29), **dict.fromkeys(invalid)}
    assert_maps_values(spark, lambda text: parse_time(text, "dd/MM/yyyy"), expected)


def test_time_functions_ignore_session_time_zone(spark):
    start, end = (
        parse_time(F.lit(f"2025-10-05T0{h}:30"), "yyyy-MM-ddTHH:mm") for h in (2, 3)
    )
    result_df = spark.range(1).select(start, micros_between(start, end))
    assert_rows(result_df, [(datetime(2025, 10, 5, 2, 30), 3_600_000_000)])


def test_parse_time_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="may only use"):
        parse_time(F.lit(""), "d MMM yyyy")


@pytest.mark.parametrize(
    ("date1904", "expected"),
    [
        (
            False,
            {45000.5: datetime(2023, 3, 15, 12), 0.99999999: datetime(1899, 12, 31)},
        ),
        (
            False,
            {
                -693593.0: datetime.min,
                -693594.0: None,
                2958466.0: None,
                float("inf"): None,
            },
        ),
        (True, {0.0: datetime(1904, 1, 1), None: None}),
    ],
)
def test_converts_excel_serial_dates(spark, date1904, expected):
    assert_maps_values(
        spark, lambda days: from_day_serial(days, F.lit(date1904)), expected, "double"
    )


def test_service_seconds_supports_times_past_midnight(spark):
    invalid = ["", "1:5:00", "10:60:00", " 1:00:00", "100:00:00", None]
    assert_maps_values(
        spark,
        service_seconds,
        {"25:10:00": 90600, "7:05:09": 25509, **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize(
    ("type_name", "expected"),
    [
        ("int", {" -12\r\n": -12, "1.0": None, "+1": None, "1234567890": None}),
        ("smallint", {"99999": None}),
        (
            "decimal(4,2)",
            {"12.3": Decimal("12.30"), "1.234": None, "123": None, "1.": None},
        ),
        ("double", {"-1.5e3": -1500.0, "NaN": None, "1d": None}),
        ("boolean", {"Yes": True, "0": False, "y": None}),
        ("date", {"2024-02-29": date(2024, 2, 29), "2024-2-9": None}),
        ("string", {" 007 ": " 007 "}),
    ],
)
def test_convert_text_returns_null_for_lossy_or_ambiguous_casts(
    spark, type_name, expected
):
    assert_maps_values(spark, lambda text: convert_text(text, type_name), expected)


def test_convert_types_handles_invalid_values_per_error_mode(spark):
    df = create_df(spark, "`a.b` string", ("1",), (" ",), (None,), (" x",))
    types = {"a.b": "int"}
    with pytest.raises(
        SparkRuntimeException, match="column a.b has a value that is no int:  x"
    ):
        convert_types(df, types).collect()
    assert_rows(convert_types(df.limit(3), types), [(1,), (None,), (None,)])
    assert_rows(convert_types(df, types, on_error="null"), [(1,), *[(None,)] * 3])
    reported_df = convert_types(df, types, on_error="report")
    assert_rows(reported_df.select(F.inline("rejects")), [("a.b", " x")])


CSV_FRAGMENT_STRATEGY = st.sampled_from(
    [b"a", b"B", b" ", b",", b'"', b'""', b"\n", b"\r\n", b"\r", b"\xe9"]
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(CSV_FRAGMENT_STRATEGY, max_size=25).map(b"".join),
        min_size=60,
        max_size=100,
    )
)
def test_csv_parser_matches_reference_implementation(spark, contents):
    contents = contents + [b"a,B\n" + content for content in contents]
    expected = []
    for file_no, content in enumerate(contents):
        header, records = brute_force.parse_csv(content)
        for record_no, record in enumerate(records, start=1):
            fields = brute_force.record_to_dict(header, record)
            expected.append(
                (
                    file_no,
                    record_no,
                    len(record) == len(header),
                    fields["a"],
                    fields["b"],
                )
            )
    files_df = create_df(spark, "file_no int, content binary", *enumerate(contents))
    assert_rows(parse_csv_records(files_df, ["a", "b"]).drop("record"), expected)


def test_csv_parser_handles_large_fields_without_python_udf_or_shuffle(spark, capsys):
    value = 'a"\r\n,' * 200_000
    content = 'a\n"' + value.replace('"', '""') + '"' + ",x\ry" * 50_000
    records_df = parse_csv_records(
        create_df(spark, "content binary", (content.encode(),)), ["a"]
    )
    assert_rows(records_df.select("a"), [(value,)])
    plan = get_query_plan(records_df, capsys)
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
