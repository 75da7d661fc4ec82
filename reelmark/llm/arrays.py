"""NumPy helpers for runs and ragged ranges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    shifts = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    (bounds,) = is_boundary.nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values, for chaining hashes."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
