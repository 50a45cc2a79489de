"""Helpers for processing a task's Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")

_SLICE_BYTES = 4 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about 4 MB of a string or binary column."""
    for batch in batches:
        lengths = pc.binary_length(batch[payload_column]).fill_null(0).to_numpy()
        for start, stop in _run_bounds(np.cumsum(lengths) // _SLICE_BYTES):
            yield batch.slice(start, stop - start)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. Input must be sorted by ``key``."""
    keyed_slices = (
        (batch[key][start].as_py(), batch.slice(start, stop - start))
        for batch in batches
        for start, stop in _run_bounds(batch[key].to_numpy())
    )
    for _, group in groupby(keyed_slices, itemgetter(0)):
        first, *rest = (batch_slice for _, batch_slice in group)
        yield pa.concat_batches([first, *rest]) if rest else first


def _run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *change_indices.tolist(), len(values)] if len(values) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment of a flat numeric array as one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(binary_array: pa.Array, dtype: Any) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `to_binary` into its values and offsets."""
    values = np.frombuffer(b"".join(binary_array.to_numpy(zero_copy_only=False)), dtype)
    return values, lengths_to_offsets(
        pc.binary_length(binary_array).to_numpy() // values.itemsize
    )


def broadcast_resource(
    spark: SparkSession, factory: Callable[..., Tool], *args: Any
) -> Callable[[], Tool]:
    """Broadcast plain, size-bounded data; return a getter caching ``factory(*args)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_resource() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(*broadcast.value["data"])
        return broadcast.value["tool"]

    return get_resource
