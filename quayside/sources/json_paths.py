"""Discover the paths and types in JSON files with an unknown schema."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.expand import expand_rows
from quayside.sources.json_text import Integer, Number, parse, replace_lone_surrogates

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    Integer: "integer",
    Number: "number",
}


def discover_schema(files: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count values and files per ``json_path`` and ``json_type``, at any nesting depth.

    Paths have the form ``$/students[]/id``. An ``integer`` is a number with no fraction or
    exponent. Invalid files are skipped. Counts are pre-aggregated per file before the shuffle.
    """

    def count_values(body: str) -> list[tuple]:
        counts = Counter()
        for segments, values in _values_by_path(body):
            path = "$" + "".join("[]" if key is None else f"/{key}" for key in segments)
            for value_type, n_values in Counter(map(type, values)).items():
                counts[path, _JSON_TYPES[value_type]] += n_values
        return [
            (*path_and_type, n_values) for path_and_type, n_values in counts.items()
        ]

    bodies_df = files.select(*by, "body").dropna(subset="body")
    counts_df = expand_rows(
        bodies_df,
        ["body"],
        count_values,
        "json_path string, json_type string, n bigint",
    )
    return counts_df.groupBy(*by, "json_path", "json_type").agg(
        F.sum("n").alias("n_values"), F.count("*").alias("n_files")
    )


def discover_paths(files: DataFrame) -> DataFrame:
    """Return ``n_values`` per path and ``json_type``, with paths in machine-readable form.

    ``steps`` holds the path as an array of object keys, where null denotes array elements.
    ``n_bits`` is the bit width of the largest integer at that path.
    """

    def count_values(body: str) -> Iterator[tuple]:
        for segments, values in _values_by_path(body):
            n_bits = max(
                (_bit_width(v) for v in values if isinstance(v, Integer)), default=0
            )
            for value_type, n_values in Counter(map(type, values)).items():
                yield segments, _JSON_TYPES[value_type], n_values, n_bits

    ddl = "steps array<string>, json_type string, n_values bigint, n_bits int"
    counts_df = expand_rows(files.select("body").dropna(), ["body"], count_values, ddl)
    return counts_df.groupBy("steps", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.max("n_bits").alias("n_bits")
    )


def _values_by_path(body: str) -> Iterator[tuple[tuple, list]]:
    try:
        stack = [((), [parse(body)])]
    except ValueError:
        return
    while stack:
        segments, values = stack.pop()
        yield segments, values
        children = defaultdict(list)
        for value in values:
            if isinstance(value, dict):
                for key, child in value.items():
                    children[key].append(child)
            elif isinstance(value, list):
                children[None] += value
        stack += [
            ((*segments, key and replace_lone_surrogates(key)), nodes)
            for key, nodes in children.items()
        ]


def _bit_width(number: Integer) -> int:
    """Return the bit width. Digits past the first 40 are ignored, as they don't affect the type."""
    return int(number[:40]).bit_length()
