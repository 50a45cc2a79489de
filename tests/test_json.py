import json
import random
from contextlib import suppress
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.datasets.school_marks import SCHEMAS_BY_SHAPE, validate_files
from quayside.operators.reshape import (
    attach_headers,
    flatten_structs,
    unnest_records,
    unnest_with_meta,
)
from quayside.plans import json_exports
from quayside.queries.documents import json_inferred_export
from quayside.sources import json_inference, json_text
from quayside.sources.json_files import (
    json_records_scan,
    parse_files,
    parse_with_fallback,
)
from quayside.sources.json_inference import (
    flatten_inferred,
    infer_layout,
    parse_inferred,
)
from quayside.sources.json_paths import discover_schema
from tests import brute_force
from tests.support import assert_rows, create_df, get_query_plan

NESTED_DOCUMENT = {
    "school_name": "Hill",
    "class": {
        "level": 3,
        "room": "R2",
        "teacher": "Ode",
        "facility": {"monitor": True},
    },
    "students": [{"id": "s1", "name": "Ana", "grade": {"math": 7}}, None, {"id": "s2"}],
}


def create_json_files_df(spark, *documents):
    bodies = (
        d if d is None or isinstance(d, str) else json.dumps(d, indent=1)
        for d in documents
    )
    return create_df(spark, "file_id int, body string", *enumerate(bodies))


@pytest.fixture
def documents(spark):
    files_df = create_json_files_df(
        spark, NESTED_DOCUMENT, {"students": []}, {}, {"students": [{"id": "s3"}]}
    )
    return json_records_scan(files_df, SCHEMAS_BY_SHAPE["deep"])


def test_parse_files_requires_single_valid_value_of_declared_type(spark):
    # Intentionally invalid input.
    invalid_bodies = [
        None,
        "",
        "{",
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": 1,}',
        "[]",
    ]
    parsed_df = parse_files(
        create_json_files_df(spark, " {}\n", *invalid_bodies, '{"a": NaN}', "null"),
        "a bigint",
    )
    assert_rows(parsed_df.dropna(subset="document").select("file_id"), [(0,)])


def test_parsing_fuzzed_files_matches_python_json(spark):
    # Generate valid JSON files, then corrupt them at random.
    rng, bodies, expected = random.Random(5), [], []
    values = [
        "1",
        "-20",
        "1.0",
        "1e1",
        '"3"',
        '"\\u0041\\""',
        "true",
        "null",
        "[1, {}]",
        '{"a": 2}',
    ]
    for file_id in range(3_000):
        fields = (f'"{rng.choice("abA")}": {rng.choice(values)}' for _ in range(3))
        body = f"{{{', '.join(fields)}}}"
        offset = rng.randrange(len(body) + 1)
        noise = rng.choice(["", *"{}[],:\"'\\/0.e+- \t\n\f\0\u00a0"])
        bodies.append(body[:offset] + noise + body[offset + rng.randrange(2) :])
        with suppress(ValueError):
            document = json.loads(bodies[-1])
            typed_values = (
                document[k] if type(document.get(k)) is expected_type else None
                for k, expected_type in zip("ab", (int, str))
            )
            expected.append((file_id, *typed_values))
    assert_rows(
        json_records_scan(create_json_files_df(spark, *bodies), "a bigint, b string"),
        expected,
    )


def test_falls_back_to_python_only_when_spark_parsing_fails(spark):
    files_df = create_json_files_df(spark, NESTED_DOCUMENT, '{"a": 1, "a": 2}', "{")
    readers = (lambda variant: F.lit("jvm")), (lambda value: "python")
    parsed_df = parse_with_fallback(files_df, *readers, "string", finish=F.trim)
    assert_rows(parsed_df.drop("body"), enumerate(["jvm", "python", None]))


def test_parsing_and_schema_discovery_handle_files_exceeding_spark_limits(spark):
    oversized_values = [
        '"' + "x" * 21_000_000 + '"',
        "[" * 1_001 + "]" * 1_001,
        "9" * 4_400,
    ]
    bodies = [
        f'[{{"id": "s1", "math": 7, "physics": "8", "extra": {value}}}]'
        for value in oversized_values
    ]
    files_df = create_json_files_df(spark, *bodies, bodies[2][:-1])
    students_df = json_records_scan(files_df, SCHEMAS_BY_SHAPE["flat"]).select(
        "file_id", "id", "math", "physics"
    )
    assert_rows(students_df, [(file_id, "s1", 7, None) for file_id in range(3)])
    validation_df = validate_files(files_df.withColumn("shape", F.lit("flat"))).select(
        "file_id", "verdict"
    )
    assert_rows(validation_df, enumerate(["faulty"] * 3 + ["malformed"]))
    schema_df = (
        discover_schema(files_df).filter("json_path = '$[]/extra'").select("json_type")
    )
    assert_rows(schema_df, [("string",), ("array",), ("integer",)])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([*"{}[],: 1", '"a"', '"a":', "[1.5]", '{"b":null}']), max_size=6
    )
)
def test_deeply_nested_json_parses_like_shallow_json(fragments):
    def round_trip(depth):
        with suppress(ValueError):
            value = json_text.parse(
                '{"k":[' * depth + "".join(fragments) + "]}" * depth
            )
            return json_text.serialize(value)[6 * depth : -2 * depth]

    assert round_trip(6_000) == round_trip(6)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    files_df = create_json_files_df(
        spark,
        '[{"n": "71", "s": 71, "b": 1, "d": "1"}, {"n": 7.0, "d": 2, "s": ""}, 5]',
    )
    records_df = json_records_scan(
        files_df, "array<struct<n: bigint, s: string, b: boolean, d: double>>"
    )
    assert_rows(records_df, [(0, None, None, None, None), (0, None, "", None, 2.0)])


def test_duplicate_keys_keep_last_value(spark):
    files_df = create_json_files_df(spark, '{"a": {"b": 1}, "a": 2}')
    assert_rows(json_records_scan(files_df, "a bigint"), [(0, 2)])
    assert_rows(
        discover_schema(files_df), [("$", "object", 1, 1), ("$/a", "integer", 1, 1)]
    )


def test_schema_discovery_counts_file_once_for_colliding_paths(spark):
    schema_df = discover_schema(create_json_files_df(spark, {"a/b": 1, "a": {"b": 2}}))
    assert_rows(schema_df.filter("json_type = 'integer'"), [("$/a/b", "integer", 2, 1)])


def test_unnest_with_meta_puts_record_columns_before_header_columns(documents, capsys):
    records_df = unnest_with_meta(
        documents, "students", ["school_name", "class.facility"]
    )
    assert records_df.columns == [
        *("id", "name", "grade.math", "grade.physics", "grade.chemistry"),
        *("school_name", "class.facility.monitor", "class.facility.projector"),
    ]
    assert_rows(
        records_df.select(
            "id", "`grade.math`", "school_name", "`class.facility.monitor`"
        ),
        [("s1", 7, "Hill", True), ("s2", None, "Hill", True), ("s3", None, None, None)],
    )
    plan = get_query_plan(records_df, capsys)
    assert "Exchange" not in plan and plan.count("parseJson") == 1


def test_unnest_records_uses_custom_separator(documents):
    assert unnest_records(documents, "students", sep="_").columns[2:4] == [
        "grade_math",
        "grade_physics",
    ]


def test_flatten_structs_supports_dotted_keys_and_rejects_name_collisions(spark):
    df = spark.sql("SELECT named_struct('b.c', 1, 'list', array(2)) AS a")
    assert flatten_structs(df).first().asDict() == {"a.b.c": 1, "a.list": [2]}
    with pytest.raises(ValueError, match="a.list"):
        flatten_structs(df.selectExpr("a", "3 AS `A.list`"))


def test_unnest_rejects_invalid_paths(documents):
    with pytest.raises(KeyError, match="class.floor"):
        unnest_with_meta(documents, "students", ["class.floor"])
    with pytest.raises(TypeError, match="not an array of records"):
        unnest_records(documents, "class")
    with pytest.raises(ValueError, match="name"):
        unnest_with_meta(
            documents.withColumnRenamed("school_name", "name"), "students", ["name"]
        )


def test_attach_headers_matches_unnest_with_meta(documents):
    records_df = unnest_with_meta(documents, "students", ["file_id"])
    joined_df = attach_headers(
        records_df, documents.select("file_id", "school_name"), ["file_id"]
    )
    unnested_df = unnest_with_meta(documents, "students", ["file_id", "school_name"])
    assert_rows(
        *(df.select("file_id", "id", "school_name") for df in (joined_df, unnested_df))
    )


def test_attach_headers_without_join_key_requires_exactly_one_header(documents):
    records_df = unnest_records(documents, "students")
    headers_df = documents.select("school_name")
    assert_rows(
        attach_headers(records_df, headers_df.dropna()).select("school_name"),
        [("Hill",)] * 3,
    )
    with pytest.raises(ValueError, match="exactly one header"):
        attach_headers(records_df, headers_df)


def test_export_writes_dotted_headers_and_reports_malformed_files(spark, root):
    files_df = create_json_files_df(
        spark, NESTED_DOCUMENT, json.dumps(NESTED_DOCUMENT)[:-3], None
    )
    json_exports.export_records(
        files_df, SCHEMAS_BY_SHAPE["nested"], "students", root, "marks", ["class.room"]
    )
    part_files = Path(root, "destination/json/marks.csv").glob("*.csv")
    assert {
        line for part_file in part_files for line in part_file.read_text().splitlines()
    } == {
        "file_id,id,name,grade.math,grade.physics,grade.chemistry,class.room",
        "0,s1,Ana,7,,,R2",
        "0,s2,,,,,R2",
    }
    assert_rows(spark.read.parquet(f"{root}/reports/marks"), [(1,), (2,)])


def test_schema_inference_preserves_all_values(spark):
    files_df = create_json_files_df(
        spark,
        {
            "n": "top",
            "tags": [{"x": 1}],
            "data": {"rows": [{"n": 1, "m": 1}, {"n": 2, "N": True}]},
        },
        [{"m": 0.5, "mixed": {"a": 2**70}}, {"mixed": 3}, {"mixed": "x", "list": [1]}],
        {"n": "alone"},
        "{",
    )
    layout = infer_layout(files_df)
    flattened_df = flatten_inferred(parse_inferred(files_df, layout), layout)
    assert layout.record_path == ("data", "rows")
    assert [
        {k: v for k, v in row.asDict().items() if v is not None}
        for row in flattened_df.collect()
    ] == [
        {
            "file_id": 0,
            "position": 0,
            "m": 1.0,
            "n_2": 1,
            "n_3": "top",
            "tags": '[{"x":1}]',
        },
        {
            "file_id": 0,
            "position": 1,
            "N": True,
            "n_2": 2,
            "n_3": "top",
            "tags": '[{"x":1}]',
        },
        {"file_id": 1, "position": 0, "m": 0.5, "mixed.a": str(2**70)},
        {"file_id": 1, "position": 1, "mixed": "3"},
        {"file_id": 1, "position": 2, "mixed": "x", "list": "[1]"},
        {"file_id": 2, "n_3": "alone"},
    ]


def test_schema_inference_tolerates_rare_type_mismatches(spark):
    files_df = create_json_files_df(
        spark, [{"n": n} for n in range(20)], '[{"n": 0, "n": "71"}]'
    )
    layout = infer_layout(files_df)
    flattened_df = flatten_inferred(parse_inferred(files_df, layout), layout).select(
        "n", "n_misfit"
    )
    assert_rows(flattened_df, [*((n, None) for n in range(20)), (None, "71")])


def test_schema_inference_keeps_object_with_dynamic_keys_as_json_string(
    spark, monkeypatch
):
    monkeypatch.setattr(json_inference, "MAX_PATHS", 10)
    values_by_day = {f"day{n}": n for n in range(10, 40)}
    files_df = create_json_files_df(
        spark, [{"id": "a", "by_day": values_by_day}, {"id": "b", "by_day": {}}]
    )
    layout = infer_layout(files_df)
    flattened_df = flatten_inferred(parse_inferred(files_df, layout), layout).drop(
        "file_id", "position"
    )
    assert_rows(
        flattened_df,
        [(json.dumps(values_by_day, separators=(",", ":")), "a"), ("{}", "b")],
    )


def test_inferred_export_includes_all_sample_records(spark, data_dir):
    expected = []
    for file, document in brute_force.iter_valid_documents(data_dir):
        records = document.get("students") if isinstance(document, dict) else document
        indexed_records = list(enumerate(records)) if isinstance(records, list) else []
        for position, record in indexed_records or [(None, None)]:
            name = record.get("name") if isinstance(record, dict) else None
            expected.append((file["file_id"], position, name))
    assert_rows(
        json_inferred_export(spark, data_dir).select("file_id", "position", "name"),
        expected,
    )
