"""Strict type conversion for string columns, with configurable handling of invalid values."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.columns import column
from quayside.functions.text import cast_if_matches, trim_whitespace
from quayside.functions.times import parse_time

# Maps column names to Spark types, such as {"amount": "decimal(12,2)"}.
ColumnTypes = Mapping[str, str]
# Maps column names to input formats: a datetime pattern, or a regex for other types.
ColumnFormats = Mapping[str, str]


def convert_text(text: Column, type_name: str, fmt: str | None = None) -> Column:
    """Trim and cast text to ``type_name``, returning null if it does not match the format.

    Values are never truncated or coerced: ``1.5`` is not a valid integer and ``1.234`` is not a
    valid ``decimal(12,2)``. If the target type is string, the text is returned unchanged.
    """
    data_type = DataType.fromDDL(type_name)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (DateType, TimestampNTZType, TimestampType)):
        default_fmt = (
            "yyyy-MM-dd" if isinstance(data_type, DateType) else "yyyy-MM-dd HH:mm:ss"
        )
        return parse_time(trim_whitespace(text), fmt or default_fmt).cast(data_type)
    return cast_if_matches(
        trim_whitespace(text), fmt or _default_pattern(data_type), data_type
    )


def convert_types(
    df: DataFrame,
    types: ColumnTypes,
    formats: ColumnFormats | None = None,
    on_error: Literal["raise", "null", "report"] = "raise",
) -> DataFrame:
    """Cast string columns to the given types. Blank values become null and are never an error.

    An invalid value fails the job (``raise``) or becomes null (``null``). With ``report`` it
    becomes null and is recorded in a new ``rejects`` column, an array of structs with
    ``column_name`` and ``raw_text``.
    """
    if on_error not in ("raise", "null", "report"):
        raise ValueError(
            f"on_error must be 'raise', 'null' or 'report', not {on_error!r}"
        )
    converted, rejects = {}, []
    for name, type_name in types.items():
        raw = column(name)
        converted[name] = value = convert_text(
            raw, type_name, (formats or {}).get(name)
        )
        if on_error == "null":
            continue
        is_invalid = value.isNull() & (trim_whitespace(raw) != "")
        if on_error == "raise":
            message = F.concat(
                F.lit(f"column {name} has a value that is no {type_name}: "), raw
            )
            converted[name] = F.when(is_invalid, F.raise_error(message)).otherwise(
                value
            )
        else:
            reject = F.struct(F.lit(name).alias("column_name"), raw.alias("raw_text"))
            rejects.append(F.when(is_invalid, reject))
    if on_error == "report":
        df = df.withColumn("rejects", F.array_compact(F.array(*rejects)))
    return df.withColumns(converted)


def _default_pattern(data_type: DataType) -> str:
    if isinstance(data_type, LongType):
        return "-?[0-9]{1,18}"
    if isinstance(data_type, IntegralType):
        return "-?[0-9]{1,9}"
    if isinstance(data_type, DecimalType):
        integer_part = f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        return (
            rf"{integer_part}(?:\.[0-9]{{1,{data_type.scale}}})?"
            if data_type.scale
            else integer_part
        )
    if isinstance(data_type, FractionalType):
        return r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
    if isinstance(data_type, BooleanType):
        return "(?i:true|false|yes|no|1|0)"
    raise TypeError(f"text cannot be converted to {data_type.simpleString()}")
