"""Export JSON files as CSV to ``<root>/destination/json/<name>.csv``.

``files`` contains each file's text in ``body``; its other columns identify the file and come first
in every exported row. Malformed files produce no rows and are listed in
``<root>/reports/<name>``. Each job returns a DataFrame read back from its export.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from quayside.functions.columns import quoted
from quayside.operators.reshape import (
    FieldPath,
    attach_headers,
    flatten_structs,
    unnest_with_meta,
)
from quayside.runtime import staged
from quayside.sinks.exports import csv_export, parquet_export, write_report
from quayside.sources.json_files import extract_document_fields, parse_files
from quayside.sources.json_inference import (
    flatten_inferred,
    infer_layout,
    parse_inferred,
)
from quayside.storage.paths import sanitize_path_segment


def export_flat(files: DataFrame, schema: str, root: str, name: str) -> DataFrame:
    """Export one row per object in each file's top-level array."""
    with _parse_and_report(parse_files(files, schema), root, name) as parsed:
        return csv_export(
            flatten_structs(extract_document_fields(parsed)),
            f"{_output_path_stem(root, name)}.csv",
        )


def export_records(
    files: DataFrame,
    schema: str,
    record_path: FieldPath,
    root: str,
    name: str,
    meta: Sequence[FieldPath] = (),
) -> DataFrame:
    """Export one row per record at ``record_path``, repeating the header fields in ``meta``."""
    key_cols = _file_key(files)
    with _parse_and_report(parse_files(files, schema), root, name) as parsed:
        records = unnest_with_meta(
            extract_document_fields(parsed), record_path, [*meta, *key_cols]
        )
        fields = [quoted(field) for field in records.columns if field not in key_cols]
        return csv_export(
            records.select(*key_cols, *fields), f"{_output_path_stem(root, name)}.csv"
        )


def export_joined(
    files: DataFrame, schema: str, record_field: str, root: str, name: str
) -> DataFrame:
    """Write headers and records to two tables, ``<name>_headers`` and ``<name>_records``.

    The CSV export joins each record to the header of its source file.
    """
    key_cols = _file_key(files)
    stem = _output_path_stem(root, name)
    with _parse_and_report(parse_files(files, schema), root, name) as parsed:
        documents = extract_document_fields(parsed)
        headers = parquet_export(
            flatten_structs(documents.drop(record_field)), f"{stem}_headers"
        )
        records = parquet_export(
            unnest_with_meta(documents, [record_field], key_cols), f"{stem}_records"
        )
    return csv_export(attach_headers(records, headers, key_cols), f"{stem}.csv")


def export_inferred(files: DataFrame, root: str, name: str) -> DataFrame:
    """Export files with an unknown schema, using the columns and types from `infer_layout`."""
    layout = infer_layout(files)
    with _parse_and_report(parse_inferred(files, layout), root, name) as parsed:
        return csv_export(
            flatten_inferred(parsed, layout), f"{_output_path_stem(root, name)}.csv"
        )


@contextmanager
def _parse_and_report(files: DataFrame, root: str, name: str) -> Iterator[DataFrame]:
    """Stage files so each is parsed once, report malformed ones, and yield the staged DataFrame."""
    with staged(files.drop("body")) as parsed:
        write_report(parsed.filter("document IS NULL").drop("document"), root, name)
        yield parsed


def _file_key(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "body"]


def _output_path_stem(root: str, name: str) -> str:
    return f"{root}/destination/json/{sanitize_path_segment(name)}"
