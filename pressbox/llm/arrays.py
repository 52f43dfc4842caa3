"""Executor-side helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start, ..., start + length - 1` of all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(values)])
        )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by `key`."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_run_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_run_start]])
            buffer = []
        elif buffer and buffer[0][key][0] != batch[key][0]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch[last_run_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_slices(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `size` elements."""
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    byte_offsets = pa.array((offsets - offsets[0]) * values.itemsize, pa.int32())
    data = pa.py_buffer(values[offsets[0] : offsets[-1]])
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )
