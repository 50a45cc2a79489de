"""Flatten JSON files with an unknown schema, inferring columns and types across all files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside.functions.columns import deduplicate_names
from quayside.functions.json_values import (
    TAGGED_VALUE_TYPE,
    get_nested_value,
    is_compatible_type,
)
from quayside.runtime import create_local_df, materialize
from quayside.sources.json_files import ROOT_PATH, parse_with_fallback
from quayside.sources.json_paths import discover_paths
from quayside.sources.json_text import describe

# Exceeding this many paths indicates dynamic keys (data used as object keys). The least frequent
# paths are then not flattened, and their parent objects are kept as JSON strings.
MAX_PATHS = 10_000
# Minimum fraction of values that must match a type. Mismatched values go to a separate column.
_TYPE_MATCH_THRESHOLD = 0.9

PathSegments = tuple[str | None, ...]


class InferredColumn(NamedTuple):
    """A column spec. ``type_name`` is a Spark type, or ``json`` for text that may hold objects."""

    in_header: bool
    keys: tuple[str, ...]
    type_name: str
    has_misfits: bool = False


class Layout(NamedTuple):
    """The path to the records array, if any, and the inferred columns."""

    record_path: tuple[str, ...]
    columns: list[InferredColumn]

    def part(self, in_header: bool) -> list[InferredColumn]:
        return [column for column in self.columns if column.in_header == in_header]


def infer_layout(files: DataFrame, record_path: Sequence[str] | None = None) -> Layout:
    """Infer a flat table layout from every value in every valid file.

    Records are the elements of a top-level array or of the array at ``record_path``, which
    defaults to the array with the most objects. Each column gets the narrowest type that matches
    at least 90% of its values. No value is lost: a ``"71"`` among numbers is kept as a mismatch.
    """
    path_stats, truncated_paths = _frequent_paths(materialize(discover_paths(files)))
    record_path = (
        _largest_array_path(path_stats) if record_path is None else tuple(record_path)
    )

    def resolve_path(segments: PathSegments) -> tuple[bool, PathSegments]:
        for array_path in ((), record_path):
            if segments[: len(array_path) + 1] == (*array_path, None):
                return False, segments[len(array_path) + 1 :]
        return True, segments

    stats_by_column = defaultdict(list)
    for path in path_stats:
        if tuple(path.steps) not in ((), record_path) or path.json_type not in (
            "array",
            "null",
        ):
            stats_by_column[resolve_path(tuple(path.steps))].append(path)
    types = {
        location: _infer_narrowest_type(stats)
        for location, stats in stats_by_column.items()
    }
    for in_header, keys in map(resolve_path, truncated_paths):
        types[in_header, keys[: keys.index(None)] if None in keys else keys] = (
            "json",
            False,
        )
    columns = (
        InferredColumn(*location, *spec) for location, spec in types.items() if spec
    )
    return Layout(
        record_path, sorted(column for column in columns if None not in column.keys)
    )


def parse_inferred(files: DataFrame, layout: Layout) -> DataFrame:
    """Add a ``document`` column with each valid file's ``header`` and ``records`` values."""
    header_paths, field_paths = (
        [c.keys for c in layout.part(in_header)] for in_header in (True, False)
    )
    values_ddl = f"array<{TAGGED_VALUE_TYPE}>"

    def extract_tagged(parent: Column, paths: list[PathSegments]) -> Column:
        values = F.array(*(get_nested_value(parent, keys) for keys in paths)).cast(
            "array<variant>"
        )
        tagged = F.transform(
            values, lambda v: F.struct(F.schema_of_variant(v), v.cast("string"))
        )
        return tagged.cast(values_ddl)

    def from_variant(parsed: Column) -> Column:
        return F.transform(
            F.array(F.try_variant_get(parsed, ROOT_PATH, "variant")), from_root
        )[0]

    def from_root(root: Column) -> Column:
        arrays = (get_nested_value(root, keys) for keys in ((), layout.record_path))
        records = F.coalesce(
            *(F.try_variant_get(value, "$", "array<variant>") for value in arrays)
        )
        return F.struct(
            extract_tagged(root, header_paths).alias("header"),
            F.transform(
                records, lambda record: extract_tagged(record, field_paths)
            ).alias("records"),
        )

    def from_value(root: Any) -> dict:
        records = (
            root if isinstance(root, list) else _get_at_path(root, layout.record_path)
        )
        return {
            "header": [describe(_get_at_path(root, keys)) for keys in header_paths],
            "records": [
                [describe(_get_at_path(record, keys)) for keys in field_paths]
                for record in (records if isinstance(records, list) else [])
            ],
        }

    document_ddl = f"struct<header: {values_ddl}, records: array<{values_ddl}>>"
    return parse_with_fallback(
        files, from_variant, from_value, document_ddl, lambda x: x
    )


def flatten_inferred(parsed_df: DataFrame, layout: Layout, sep: str = ".") -> DataFrame:
    """Return one row per record from `parse_inferred`, with its ``position``, fields and header.

    A valid file with no records still yields one row. Other arrays remain JSON strings.
    Columns are named after their path, and duplicate names get a numeric suffix. Values that do
    not match their column's type are kept as strings in ``<name>_misfit``.
    """
    passthrough_cols = [
        name for name in parsed_df.columns if name not in ("body", "document")
    ]
    names, values = [], []
    for in_header, source_col in ((False, "_record"), (True, "_header")):
        for index, column in enumerate(layout.part(in_header)):
            for suffix, value in _build_value_columns(
                F.col(source_col)[index], column
            ).items():
                names.append((sep.join(column.keys) or "value") + suffix)
                values.append(value)
    records = F.posexplode_outer("document.records").alias("_position", "_record")
    return (
        parsed_df.filter(F.col("document").isNotNull())
        .select(*passthrough_cols, F.col("document.header").alias("_header"), records)
        .select(*passthrough_cols, "_position", *values)
        .toDF(*deduplicate_names([*passthrough_cols, "position", *names]))
    )


def _frequent_paths(paths_df: DataFrame) -> tuple[list[Row], list[PathSegments]]:
    """Return up to `MAX_PATHS` most frequent paths, and the parents whose children were cut off."""
    ranked_df = paths_df.withColumn(
        "rank", F.array(-F.col("n_values"), F.size("steps"))
    )
    top_paths = ranked_df.orderBy("rank").take(MAX_PATHS + 1)
    if len(top_paths) <= MAX_PATHS:
        return top_paths, []
    cutoff_rank = top_paths[-1]["rank"]
    top_paths = [path for path in top_paths if path["rank"] < cutoff_rank]
    prefixes = {
        tuple(path.steps[:depth])
        for path in top_paths
        for depth in range(len(path.steps) + 1)
    }
    prefixes_df = create_local_df(
        paths_df.sparkSession, zip(prefixes | {()}), "steps array<string>"
    )
    truncated_df = (
        ranked_df.filter(F.col("rank") >= F.lit(cutoff_rank).cast("array<bigint>"))
        .join(prefixes_df, "steps", "left_anti")
        .select(
            F.slice("steps", 1, F.greatest(F.size("steps") - 1, F.lit(0))).alias(
                "steps"
            )
        )
        .distinct()
        .join(prefixes_df, "steps", "left_semi")
    )
    return top_paths, [tuple(row.steps) for row in truncated_df.collect()]


def _largest_array_path(path_stats: Sequence[Row]) -> tuple[str, ...]:
    arrays = [
        (path.n_values, tuple(path.steps[:-1]))
        for path in path_stats
        if path.json_type == "object" and len(path.steps) > 1
        if path.steps[-1] is None and None not in path.steps[:-1]
    ]
    return max(arrays)[1] if arrays else ()


def _infer_narrowest_type(path_stats: Sequence[Row]) -> tuple[str, bool] | None:
    """Return ``(type_name, has_misfits)``, or ``None`` for objects, whose fields become columns."""
    counts = {
        path.json_type: path.n_values for path in path_stats if path.json_type != "null"
    }
    if counts.pop("object", 0) and not counts:
        return None
    n_bits = max(path.n_bits for path in path_stats)
    match_counts = {
        "boolean": counts.get("boolean", 0),
        "bigint": counts.get("integer", 0) * (n_bits <= 63),
        "double": (counts.get("integer", 0) + counts.get("number", 0)) * (n_bits <= 53),
    }
    for threshold in (1, _TYPE_MATCH_THRESHOLD):
        for type_name, n_matches in match_counts.items():
            if n_matches and n_matches >= threshold * sum(counts.values()):
                return type_name, threshold < 1
    return "string", False


def _get_at_path(value: Any, keys: PathSegments) -> Any:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _build_value_columns(
    tagged_value: Column, column: InferredColumn
) -> dict[str, Column]:
    """Build the output columns for a tagged value, keyed by column name suffix."""
    if column.type_name == "json":
        return {"": tagged_value.text}
    text = F.when(~tagged_value.kind.startswith("OBJECT"), tagged_value.text)
    if column.type_name == "string":
        return {"": text}
    is_compatible = is_compatible_type(
        tagged_value.kind, DataType.fromDDL(column.type_name)
    )
    typed = {"": F.when(is_compatible, text.try_cast(column.type_name))}
    return (
        typed | {"_misfit": F.when(~is_compatible, text)}
        if column.has_misfits
        else typed
    )
