"""Flatten nested structs and arrays into tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quayside.functions.columns import quoted

# A dotted path like "class.level", or a sequence like ["term.code"] if a field name contains a dot.
FieldPath = str | Sequence[str]


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Recursively flatten structs into columns named by field path. Arrays are not exploded."""
    paths = list(_leaf_paths(df.schema, ()))
    names = [sep.join(path) for path in paths]
    _check_name_collisions(names)
    return df.select(*map(_quote_path, paths)).toDF(*names)


def unnest_records(
    documents: DataFrame, record_path: FieldPath, sep: str = "."
) -> DataFrame:
    """Explode the array at ``record_path`` into one flat row per record, without header fields."""
    return unnest_with_meta(documents, record_path, [], sep)


def unnest_with_meta(
    documents: DataFrame,
    record_path: FieldPath,
    meta: Sequence[FieldPath],
    sep: str = ".",
) -> DataFrame:
    """Explode records into flat rows and append the header fields listed in ``meta``.

    Null elements and null or empty arrays produce no rows. No shuffle is required.
    """
    records_type = _type_at(documents.schema, _split_path(record_path))
    if not (
        isinstance(records_type, ArrayType)
        and isinstance(records_type.elementType, StructType)
    ):
        raise TypeError(
            f"{record_path!r} is {records_type.simpleString()}, not an array of records"
        )
    header_paths = {sep.join(steps): steps for steps in map(_split_path, meta)}
    for steps in header_paths.values():
        _type_at(documents.schema, steps)
    _check_name_collisions([*records_type.elementType.names, *header_paths])

    # Project the header fields before exploding to avoid copying the whole array onto each record.
    projected = documents.select(
        *map(_quote_path, [_split_path(record_path), *header_paths.values()])
    )
    exploded = projected.toDF("_record", *header_paths).withColumn(
        "_record", F.explode("_record")
    )
    non_null_df = exploded.filter(F.col("_record").isNotNull())
    return flatten_structs(
        non_null_df.select("_record.*", *map(quoted, header_paths)), sep
    )


def attach_headers(
    records: DataFrame, headers: DataFrame, doc_key: Sequence[str] = ()
) -> DataFrame:
    """Join separately read records to their document headers on ``doc_key``.

    Without ``doc_key`` there must be exactly one header, which is added to every record.
    """
    _check_name_collisions(
        [*records.columns, *(n for n in headers.columns if n not in doc_key)]
    )
    if doc_key:
        return records.join(headers, list(doc_key))
    if headers.limit(2).count() != 1:
        raise ValueError("without a doc_key there must be exactly one header")
    header: Column = headers.select(F.struct(*map(quoted, headers.columns))).scalar()
    return records.withColumn("_header", header).select(
        *map(quoted, records.columns), "_header.*"
    )


def _split_path(path: FieldPath) -> tuple[str, ...]:
    return tuple(path.split(".") if isinstance(path, str) else path)


def _quote_path(steps: Sequence[str]) -> str:
    return ".".join(map(quoted, steps))


def _type_at(data_type: DataType, steps: Sequence[str]) -> DataType:
    for field_name in steps:
        if not isinstance(data_type, StructType) or field_name not in data_type.names:
            raise KeyError(f"the schema has no field {'.'.join(steps)!r}")
        data_type = data_type[field_name].dataType
    return data_type


def _leaf_paths(
    data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[str, ...]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_paths(field.dataType, (*path, field.name))
    else:
        yield path


def _check_name_collisions(names: Sequence[str]) -> None:
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"more than one column would be named {', '.join(duplicates)}")
