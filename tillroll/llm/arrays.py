"""NumPy helpers for code that runs on executors."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices. Each slice's total size, excluding its first item, is below `limit`."""
    boundaries = run_starts(np.cumsum(sizes, dtype=np.int64) // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def serialize_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays into a single value for a binary column."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> Iterator[np.ndarray]:
    """Yield the arrays from a payload written by `serialize_arrays`."""
    buffer = io.BytesIO(payload)
    while buffer.tell() < len(payload):
        yield np.load(buffer)
