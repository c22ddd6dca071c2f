"""Helpers for slicing, rebatching and accessing the buffers of Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20 times the size of the input text, so keep batches small.
TARGET_BATCH_BYTES = 1 << 20


def iter_slice_bounds(
    values: pa.Array, max_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` bounds of slices holding at most ``max_bytes``, excluding each slice's last string."""
    starts = counts_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    return pairwise(
        [*np.flatnonzero(run_start_mask(starts // max_bytes)).tolist(), len(values)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``TARGET_BATCH_BYTES`` of data in ``column``."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch[column]):
            yield batch.slice(start, end - start)


def none_if_empty(items: Iterator) -> Iterator | None:
    """Return an iterator over the same items, or None if there are none."""
    return next((chain([first], items) for first in items), None)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, treating nulls as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of ``byte_view``."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of the given lengths. Runs may be empty."""
    return np.diff(
        np.cumsum(np.concatenate([np.zeros(1, values.dtype), values]))[
            counts_to_offsets(counts)
        ]
    )


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return the indices 0 to ``count - 1`` for each run, concatenated."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def distinct_in_runs(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and distinct count of each run. The runs are sorted in place."""
    for run in np.split(values, counts_to_offsets(counts)[1:-1]):
        run.sort()
    is_first = run_start_mask(np.repeat(np.arange(len(counts)), counts), values)
    return values[is_first], run_sums(is_first, counts)


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the targets found in a sorted array, and the first index of each match."""
    indices = np.searchsorted(sorted_values, targets)
    found = (
        sorted_values.take(indices, mode="clip") == targets
        if len(sorted_values)
        else np.zeros(len(targets), bool)
    )
    return found, indices[found]
