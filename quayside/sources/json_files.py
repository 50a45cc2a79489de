"""Parse JSON files stored one per row, with the file's text in a ``body`` column.

Files are parsed in the JVM. Spark's parser rejects some valid JSON: duplicate keys, very large
files, strings or numbers, and deep nesting. Only the files it rejects fall back to a Python
parser, so a file is invalid only if it has a syntax error.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from quayside.functions.columns import evaluate_once
from quayside.functions.json_values import (
    TAGGED_VALUE_TYPE,
    container_schema,
    read_as,
    read_tagged,
)
from quayside.sources import json_text

# Spark's parser stops after the first value. To detect trailing content, each file is wrapped as
# [<body>, "<sentinel>"] and accepted only if the sentinel is parsed as the second element.
_SENTINEL = uuid.uuid4().hex
ROOT_PATH = "$[0]"

# Reads a file's root value, or the value at a dotted path, as a type: read("bigint", "class.level").
Reader = Callable[..., Column]


def parse_files(files: DataFrame, schema: DataType | str) -> DataFrame:
    """Parse ``body`` into a ``document`` column, using ``schema`` for the top-level value.

    The document is null unless the body is exactly one valid JSON value of the declared type.
    Nested values with a mismatched JSON type are null, and duplicate keys keep the last value.
    """
    return parse_files_with(files, lambda read: read(schema))


def parse_files_with(
    files: DataFrame, build_document: Callable[[Reader], Column]
) -> DataFrame:
    """Like `parse_files`, but ``build_document`` assembles the document from values in the body."""
    projections: dict[tuple, tuple[str, DataType, str]] = {}

    def register_projection(schema: DataType | str, path: str = "") -> Column:
        data_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        projections.setdefault(
            (str(schema), path), (f"_{len(projections)}", data_type, path)
        )
        return F.col("body")

    def build_from(read_projection: Callable[[str, DataType, str], Column]) -> Column:
        return build_document(
            lambda schema, path="": read_projection(*projections[str(schema), path])
        )

    def from_variant(parsed: Column) -> Column:
        return build_from(
            lambda _, dtype, path: read_as(
                parsed, dtype, f"{ROOT_PATH}.{path}".rstrip(".")
            )
        )

    def from_value(root: Any) -> dict:
        return {
            name: _project_to_type(root, dtype, path.split(".") if path else [])
            for name, dtype, path in projections.values()
        }

    def from_extracted(extracted: Column) -> Column:
        return build_from(lambda name, dtype, _: read_tagged(extracted[name], dtype))

    # Do a dry run to collect the paths and types that the builder reads.
    build_document(register_projection)
    fields = ", ".join(
        f"{name}: {container_schema(dtype, TAGGED_VALUE_TYPE)}"
        for name, dtype, _ in projections.values()
    )
    return parse_with_fallback(
        files, from_variant, from_value, f"struct<{fields}>", from_extracted
    )


def parse_with_fallback(
    files: DataFrame,
    from_variant: Callable[[Column], Column],
    from_value: Callable[[Any], Any],
    extracted_ddl: str,
    finish: Callable[[Column], Column],
) -> DataFrame:
    """Add ``document`` by applying ``from_variant`` to the parsed body; null for invalid JSON.

    ``from_variant`` reads the body's value at `ROOT_PATH`. If Spark rejects a valid body,
    ``from_value`` extracts data matching ``extracted_ddl`` from the Python-parsed value, and
    ``finish`` converts that data to the document.
    """
    extracted_type = DataType.fromDDL(extracted_ddl)

    def extract(body: str | None) -> Any:
        if body is None:
            return None
        try:
            root = json_text.parse(body)
        except ValueError:
            return None
        return from_value(root)

    @F.arrow_udf(extracted_type)
    def parse_rejected(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [extract(body.as_py()) for body in bodies], to_arrow_type(extracted_type)
        )

    wrapped = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{_SENTINEL}"]')))
    is_fully_parsed = F.try_variant_get("_sealed", "$[1]", "string").eqNullSafe(
        _SENTINEL
    )
    fallback = F.when(F.col("_refused").isNotNull(), finish(F.col("_refused")))
    document = F.when(is_fully_parsed, from_variant(F.col("_sealed"))).otherwise(
        fallback
    )
    return (
        files.withColumn("_sealed", evaluate_once(wrapped))
        .withColumn("_refused", parse_rejected(F.when(~is_fully_parsed, F.col("body"))))
        .withColumn("document", evaluate_once(document))
        .drop("_sealed", "_refused")
    )


def _project_to_type(value: Any, data_type: DataType, keys: list[str]) -> Any:
    """Project the value at path ``keys`` onto the shape of ``data_type``, with type-tagged leaves."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return tuple(
            _project_to_type(value, field.dataType, [field.name]) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        if not isinstance(value, list):
            return None
        return [
            _project_to_type(element, data_type.elementType, []) for element in value
        ]
    is_type_mismatch = isinstance(value, (dict, list)) and not isinstance(
        data_type, VariantType
    )
    return None if is_type_mismatch else json_text.describe(value)


def json_records_scan(files: DataFrame, schema: DataType | str) -> DataFrame:
    """Replace ``body`` with the fields of the root object, or of each object in a root array.

    Malformed files produce no rows, even for records that precede the syntax error.
    """
    return extract_document_fields(parse_files(files, schema).drop("body"))


def extract_document_fields(parsed: DataFrame) -> DataFrame:
    """Flatten ``document`` from `parse_files` into columns, exploding arrays and dropping nulls."""
    passthrough_columns = [name for name in parsed.columns if name != "document"]
    if isinstance(parsed.schema["document"].dataType, ArrayType):
        parsed = parsed.withColumn("document", F.explode("document"))
    return parsed.where(F.col("document").isNotNull()).select(
        *passthrough_columns, "document.*"
    )
