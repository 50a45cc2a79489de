"""The single entry point for running per-file Python code, such as unzipping or downloading."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.columns import quoted

# Maps the input values of one row to zero or more output tuples.
Expander = Callable[..., Iterable[tuple]]

_BATCH_ROWS = 10_000
# Keep output batches small: every worker in every chained step copies them several times.
_BATCH_BYTES = 1 << 20
# Approximate memory overhead of a Python object, excluding its payload.
_OBJECT_BYTES = 48


def expand_rows(
    df: DataFrame,
    input_columns: Sequence[str],
    expand: Expander,
    ddl: str,
    threads: int = 1,
) -> DataFrame:
    """Flat-map each row through ``expand``, replacing ``input_columns`` with its output tuples.

    ``ddl`` is the schema of those tuples. Other columns are copied to each output row without
    leaving Arrow. Output batches are bounded in size, however much data a single file produces.
    For network-bound work, each task can process ``threads`` rows concurrently.
    This step is opaque to Catalyst, so apply filters and projections before it.
    """
    passthrough = [field for field in df.schema if field.name not in input_columns]
    added_schema = StructType.fromDDL(ddl)
    output_schema = StructType(passthrough + added_schema.fields)
    added_types = to_arrow_schema(added_schema).types

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], output_rows: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(source_indices)
        passthrough_arrays = [
            values.take(indices) for values in batch.columns[: len(passthrough)]
        ]
        added_arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*output_rows), added_types)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + added_arrays, output_schema.names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, output_rows, n_bytes = [], [], 0
            passthrough_bytes = sum(
                v.nbytes for v in batch.columns[: len(passthrough)]
            ) // max(len(batch), 1)
            arguments = (
                [v.as_py() for v in values]
                for values in zip(*batch.columns[len(passthrough) :])
            )
            for source_index, expanded in enumerate(
                _map_concurrently(expand, arguments, threads)
            ):
                for row in expanded:
                    source_indices.append(source_index)
                    output_rows.append(row)
                    n_bytes += passthrough_bytes + _estimate_bytes(row)
                    if len(output_rows) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                        yield build_batch(batch, source_indices, output_rows)
                        source_indices, output_rows, n_bytes = [], [], 0
            if output_rows:
                yield build_batch(batch, source_indices, output_rows)

    input_df = df.select(
        *(quoted(field.name) for field in passthrough), *map(quoted, input_columns)
    )
    return input_df.mapInArrow(expand_batches, output_schema)


def _estimate_bytes(values: Collection) -> int:
    """Estimate the in-memory size of ``values`` in bytes, including nested values."""
    n_bytes = _OBJECT_BYTES * len(values)
    for value in values:
        if isinstance(value, (str, bytes)):
            n_bytes += len(value)
        elif isinstance(value, (tuple, list, dict)):
            n_bytes += _estimate_bytes(
                value.items() if isinstance(value, dict) else value
            )
    return n_bytes


def _map_concurrently(
    expand: Expander, arguments: Iterable[list], threads: int
) -> Iterator[Iterable]:
    """Yield the results of ``expand`` in input order, buffering at most ``threads`` of them."""
    if threads == 1:
        yield from starmap(expand, arguments)
        return
    with ThreadPoolExecutor(threads) as pool:
        futures = deque()
        for args in arguments:
            futures.append(pool.submit(expand, *args))
            if len(futures) == threads:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)
