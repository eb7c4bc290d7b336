"""Helpers for converting between Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices of about ``target_size``; a larger item ends its slice."""
    weights = sizes.astype(np.int64) + 1
    starts = run_starts((np.cumsum(weights) - weights) // target_size).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or zero for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` in ``column``."""
    for batch in batches:
        for row_slice in slices_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]
            # The worker outlives its task, and Arrow's pool would otherwise retain the batch's memory.
            pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On integers, sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array, which must not contain nulls."""
    lengths = byte_lengths(values)
    if not lengths.any():
        return lengths_to_offsets(lengths), np.empty(0, np.uint8)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from contiguous ``data``, split at element ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
