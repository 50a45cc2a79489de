"""Parse, validate and load JSON files of school marks in four schema variants (shapes).

``files`` has the columns ``file_id``, ``shape``, ``arrived_at`` and ``body``. A file is well-formed
if its shape is known and its body is valid JSON: an array for ``flat``, otherwise an object.
Student records are the objects in the top-level array or in the ``students`` array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import first_match, total
from quayside.functions.text import decode_utf8
from quayside.operators.groups import latest_per_key
from quayside.runtime import materialize
from quayside.sinks.exports import RoutedOutput, export_with_quarantine
from quayside.sinks.merge import upsert
from quayside.sinks.table import StoredTable
from quayside.sources.json_files import Reader, parse_files_with

FILE_SCHEMA = "file_id bigint, shape string, arrived_at timestamp_ntz, body string"
SUBJECTS = ["math", "physics", "chemistry"]

_MARK_FIELDS = "math: bigint, physics: bigint, chemistry: bigint"
_STUDENTS_TYPE = f"array<struct<id: string, name: string, {_MARK_FIELDS}>>"
_GRADED_STUDENTS_TYPE = (
    f"array<struct<id: string, name: string, grade: struct<{_MARK_FIELDS}>>>"
)
_CLASS_FIELDS = "level: bigint, room: string, teacher: string"
_FACILITY_FIELD = "facility: struct<monitor: boolean, projector: boolean>"

# The declared schema of each shape.
SCHEMAS_BY_SHAPE = {
    "flat": _STUDENTS_TYPE,
    "roster": f"school_name string, class string, students {_STUDENTS_TYPE}",
    "nested": f"school_name string, class struct<{_CLASS_FIELDS}>, students {_GRADED_STUDENTS_TYPE}",
    "deep": f"school_name string, class struct<{_CLASS_FIELDS}, {_FACILITY_FIELD}>, students {_GRADED_STUDENTS_TYPE}",
}
# Schema for reading the header of a "deep" file, leaving the students as variant values.
DEEP_HEADER_SCHEMA = f"school_name string, class struct<{_CLASS_FIELDS}, {_FACILITY_FIELD}>, students array<variant>"

# Unified header columns: name -> (JSON path, data type, shapes that contain the field).
_HEADER_FIELDS = {
    "school_name": ("school_name", "string", ["roster", "nested", "deep"]),
    "class_name": ("class", "string", ["roster"]),
    "class_level": ("class.level", "bigint", ["nested", "deep"]),
    "class_room": ("class.room", "string", ["nested", "deep"]),
    "class_teacher": ("class.teacher", "string", ["nested", "deep"]),
    "monitor": ("class.facility.monitor", "boolean", ["deep"]),
    "projector": ("class.facility.projector", "boolean", ["deep"]),
}


def as_class_files(objects: DataFrame) -> DataFrame:
    """Convert bucket objects to file rows, using the parent folder name as the ``shape``."""
    return objects.select(
        F.col("version_id").alias("file_id"),
        F.regexp_extract("object_key", r"([^/]*)/[^/]*\z", 1).alias("shape"),
        F.col("last_modified").alias("arrived_at"),
        decode_utf8(F.col("content")).alias("body"),
    )


def parse_class_files(files: DataFrame) -> DataFrame:
    """Add a ``document`` struct with ``students`` and ``header`` normalized to a common schema.

    ``document`` is null for malformed files. Non-object array elements are kept as nulls.
    """
    return parse_files_with(files, _parse_document)


def extract_students(classes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per student: ``passthrough_cols``, array ``position``, id, name and marks."""
    exploded = _explode_students(classes.select(*passthrough_cols, "document.students"))
    return exploded.dropna(subset="student").select("*", "student.*").drop("student")


def load_students(files: DataFrame, folder: str) -> RoutedOutput:
    """Load all students with their file's header fields, and quarantine malformed files."""
    malformed_file = F.when(
        F.col("document").isNull(), F.struct("shape", "arrived_at", "body")
    )
    classes = parse_class_files(files).select(
        "file_id", "document.*", malformed_file.alias("broken_file")
    )
    rows = _explode_students(classes).dropna(
        how="all", subset=["student", "broken_file"]
    )
    table, quarantine = export_with_quarantine(
        rows.select("file_id", "position", "student.*", "header.*", "broken_file"),
        folder,
        F.col("broken_file").isNotNull(),
    )
    return RoutedOutput(
        table.drop("broken_file"), quarantine.select("file_id", "broken_file.*")
    )


def upsert_latest_marks(files: DataFrame, table: StoredTable) -> None:
    """Upsert the latest record for each student into ``table``, based on file arrival time."""
    order_cols = ["arrived_at", "file_id", "position"]
    students = extract_students(
        parse_class_files(files), "file_id", "arrived_at"
    ).dropna(subset="id")
    latest_marks = latest_per_key(students, ["id"], order_cols)
    upsert(
        table,
        materialize(latest_marks) if table.exists else latest_marks,
        ["id"],
        order_cols,
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return a ``verdict`` and student validation error counts per file, without a shuffle."""
    students = F.col("students")
    ids = F.array_compact(students["id"])
    n_students = F.array_size(students)
    valid_counts = [
        F.array_size(F.filter(students[name], _is_valid_mark)) for name in SUBJECTS
    ]
    counts = {
        "n_students": n_students,
        "n_without_id": n_students - F.array_size(ids),
        "n_repeated": F.array_size(ids) - F.array_size(F.array_distinct(ids)),
        "n_bad_marks": n_students * len(SUBJECTS) - total(valid_counts),
    }
    verdict = first_match(
        [
            ("malformed", F.col("n_students").isNull()),
            ("no_students", F.col("n_students") == 0),
            ("faulty", F.greatest("n_without_id", "n_repeated", "n_bad_marks") > 0),
        ],
        "ok",
    )
    non_null_students = F.coalesce(F.array_compact("document.students"), F.array())
    return (
        parse_class_files(files)
        .select(
            "file_id",
            F.when(F.col("document").isNotNull(), non_null_students).alias("students"),
        )
        .select(
            "file_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
        .select("file_id", verdict.alias("verdict"), *counts)
    )


def summarize_subjects(files: DataFrame) -> DataFrame:
    """Return the count, min, max and mean of valid marks per ``school_name`` and ``subject``."""
    files_with_school = files.filter(
        F.col("shape").isin(_HEADER_FIELDS["school_name"][2])
    )
    return (
        extract_students(
            parse_class_files(files_with_school), "document.header.school_name"
        )
        .unpivot("school_name", SUBJECTS, "subject", "mark")
        .filter(_is_valid_mark(F.col("mark")))
        .groupBy("school_name", "subject")
        .agg(
            F.count("*").alias("n_marks"),
            F.min("mark").alias("min_mark"),
            F.max("mark").alias("max_mark"),
            F.avg("mark").alias("mean_mark"),
        )
    )


def _explode_students(classes: DataFrame) -> DataFrame:
    """Explode ``students`` into ``position`` and ``student``, keeping one row if null or empty."""
    elements = F.posexplode_outer("students").alias("position", "student")
    return classes.select("*", elements).drop("students")


def _is_valid_mark(mark: Column) -> Column:
    return mark.between(0, 100)


def _parse_document(read: Reader) -> Column:
    shape = F.col("shape")

    def flatten_grades(student: Column) -> Column:
        marks = [student["grade"][name].alias(name) for name in SUBJECTS]
        identity_fields = [student[name].alias(name) for name in ("id", "name")]
        return F.when(student.isNotNull(), F.struct(*identity_fields, *marks))

    students = (
        F.when(shape == "flat", read(_STUDENTS_TYPE))
        .when(shape == "roster", read(_STUDENTS_TYPE, "students"))
        .otherwise(F.transform(read(_GRADED_STUDENTS_TYPE, "students"), flatten_grades))
    )
    header = [
        F.when(shape.isin(shapes), read(type_name, path)).alias(name)
        for name, (path, type_name, shapes) in _HEADER_FIELDS.items()
    ]
    is_well_formed = F.when(shape == "flat", read("array<struct<>>").isNotNull()).when(
        shape.isin(*SCHEMAS_BY_SHAPE), read("struct<>").isNotNull()
    )
    document = F.struct(students.alias("students"), F.struct(*header).alias("header"))
    return F.when(is_well_formed, document)
