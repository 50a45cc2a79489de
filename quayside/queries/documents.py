"""Flatten, load and validate the school marks JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets import school_marks
from quayside.datasets.school_marks import SCHEMAS_BY_SHAPE, SUBJECTS
from quayside.functions.columns import deduplicate_names
from quayside.operators.reshape import flatten_structs
from quayside.plans import json_exports
from quayside.queries import inputs
from quayside.runtime import scratch_folder
from quayside.sinks.table import StoredTable
from quayside.sources.json_files import json_records_scan
from quayside.sources.json_paths import discover_schema


def json_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the files with a top-level array of students as one CSV table."""
    files_df = _read_files_by_shape(spark, data_dir, "flat")
    root = scratch_folder(spark, "json")
    return json_exports.export_flat(files_df, SCHEMAS_BY_SHAPE["flat"], root, "flat")


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export student records from the roster files, without the header fields."""
    files_df = _read_files_by_shape(spark, data_dir, "roster")
    root = scratch_folder(spark, "json")
    return json_exports.export_records(
        files_df, SCHEMAS_BY_SHAPE["roster"], "students", root, "roster"
    )


def json_nested_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export student records from the nested files, with school and class fields on each row."""
    files_df = _read_files_by_shape(spark, data_dir, "nested")
    root = scratch_folder(spark, "json")
    header_fields = ["school_name", "class.level", "class.room", "class.teacher"]
    return _sanitize_column_names(
        json_exports.export_records(
            files_df,
            SCHEMAS_BY_SHAPE["nested"],
            "students",
            root,
            "nested",
            header_fields,
        )
    )


def json_header_join_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the same rows as `json_nested_export` by joining header and student tables."""
    files_df = _read_files_by_shape(spark, data_dir, "nested")
    root = scratch_folder(spark, "json")
    exported_df = json_exports.export_joined(
        files_df, SCHEMAS_BY_SHAPE["nested"], "students", root, "nested"
    )
    return _sanitize_column_names(exported_df)


def json_header_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened header fields and ``students`` array size of each ``deep`` file."""
    documents_df = json_records_scan(
        _read_files_by_shape(spark, data_dir, "deep"), school_marks.DEEP_HEADER_SCHEMA
    )
    headers_df = documents_df.withColumn("n_elements", F.array_size("students")).drop(
        "students"
    )
    return flatten_structs(headers_df, sep="_")


def json_inferred_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all files as one CSV table using schema inference."""
    files_df = inputs.read_class_files(spark, data_dir).select("file_id", "body")
    root = scratch_folder(spark, "json")
    return _sanitize_column_names(
        json_exports.export_inferred(files_df, root, "inferred")
    )


def json_all_shapes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load student records from all four JSON shapes into one table."""
    folder = f"{scratch_folder(spark, 'json')}/students"
    return school_marks.load_students(
        inputs.read_class_files(spark, data_dir), folder
    ).table


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path and type found in the files, grouped by shape."""
    return discover_schema(inputs.read_class_files(spark, data_dir), by=["shape"])


def json_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status and error counts for its student records."""
    return school_marks.validate_files(inputs.read_class_files(spark, data_dir))


def student_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each student's latest marks in two batches: files before November, then the rest."""
    files_df = inputs.read_class_files(spark, data_dir)
    table = StoredTable(spark, f"{scratch_folder(spark, 'json')}/newest_marks")
    for batch_filter in (inputs.before, inputs.since):
        school_marks.upsert_latest_marks(
            batch_filter(files_df, "arrived_at", inputs.NOVEMBER), table
        )
    return table.read().select("id", "name", *SUBJECTS, "file_id", "arrived_at")


def school_subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid marks by school and subject."""
    return school_marks.summarize_subjects(inputs.read_class_files(spark, data_dir))


def _read_files_by_shape(spark: SparkSession, data_dir: str, shape: str) -> DataFrame:
    files_df = inputs.read_class_files(spark, data_dir)
    return files_df.filter(F.col("shape") == shape).select("file_id", "body")


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*deduplicate_names([name.replace(".", "_") for name in df.columns]))
