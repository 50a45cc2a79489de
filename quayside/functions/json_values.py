"""Apply a schema to parsed JSON (Spark's VARIANT) without type coercion.

``from_json`` coerces ``71`` to ``"71"`` and discards the rest of a document after some type
mismatches. Here a mismatched value becomes null and all other values are unaffected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from quayside.functions.columns import quoted

# A value parsed outside Spark: the JSON type name assigned by the parser, and the value's text.
TAGGED_VALUE_TYPE = "struct<kind: string, text: string>"


def read_as(value: Column, data_type: DataType, path: str = "$") -> Column:
    """Read the JSON at ``path`` as ``data_type``, ignoring unknown fields."""
    return _cast_leaves(
        F.try_variant_get(value, path, container_schema(data_type)),
        data_type,
        _cast_variant,
    )


def read_tagged(value: Column, data_type: DataType) -> Column:
    """Like `read_as`, but for a column shaped like ``data_type`` with `TAGGED_VALUE_TYPE` leaves."""
    return _cast_leaves(value, data_type, _cast_tagged_value)


def get_nested_value(value: Column, keys: Sequence[str]) -> Column:
    """Return the JSON value at a path of object keys, which may contain any character."""
    for key in keys:
        value = F.try_variant_get(
            value, "$", f"struct<{quoted(key)}: variant>"
        ).getField(key)
    return value


def container_schema(data_type: DataType, leaf_type: str = "variant") -> str:
    """Return the DDL schema of ``data_type`` with every leaf replaced by ``leaf_type``."""
    if isinstance(data_type, StructType):
        fields = (
            f"{quoted(field.name)}: {container_schema(field.dataType, leaf_type)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{container_schema(data_type.elementType, leaf_type)}>"
    return leaf_type


def _cast_leaves(
    value: Column, data_type: DataType, cast_leaf: Callable[[Column, DataType], Column]
) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_leaves(value[f.name], f.dataType, cast_leaf).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _cast_leaves(element, data_type.elementType, cast_leaf),
        )
    return cast_leaf(value, data_type)


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, VariantType):
        return value
    return F.when(
        is_compatible_type(F.schema_of_variant(value), data_type),
        value.try_cast(data_type),
    )


def _cast_tagged_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, VariantType):
        parsed = F.try_parse_json(value.text)
        return F.when(value.kind == "STRING", value.text.cast(data_type)).otherwise(
            parsed
        )
    return F.when(
        is_compatible_type(value.kind, data_type), value.text.try_cast(data_type)
    )


def is_compatible_type(json_type: Column, data_type: DataType) -> Column:
    """Check whether a JSON type, as named by Spark's parser, can be read as ``data_type``."""
    if isinstance(data_type, IntegralType):
        return json_type == "BIGINT"
    if isinstance(data_type, FractionalType):
        return json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL")
    if isinstance(data_type, BooleanType):
        return json_type == "BOOLEAN"
    if isinstance(data_type, (StringType, DateType, TimestampType, TimestampNTZType)):
        return json_type == "STRING"
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")
