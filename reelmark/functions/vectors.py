"""Validation and conversion helpers for embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.functions.columns import ColumnOrName
from reelmark.functions.text import strip

DIMENSIONS = 32
DEFAULT_COLLECTION = "movies"


def is_nonzero_vector(vector: ColumnOrName) -> Column:
    """Check that a vector is non-zero. Cosine similarity is undefined for the zero vector."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def is_valid_vector(vector: ColumnOrName, dimensions: int = DIMENSIONS) -> Column:
    """Check that an externally supplied vector has exactly ``dimensions`` finite values, not all zero."""
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (F.size(vector) == dimensions) & is_finite & is_nonzero_vector(vector)


def resolve_collection_name(name: ColumnOrName) -> Column:
    """Return the stripped collection name, or the default if it is null or blank."""
    return F.coalesce(F.nullif(strip(name), F.lit("")), F.lit(DEFAULT_COLLECTION))


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a non-zero vector to unit length, in double precision."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, value: acc + value.cast("double") * value,
        lambda squared_norm: F.transform(
            vector, lambda value: value / F.sqrt(squared_norm)
        ),
    )


def squared_distance(vector: ColumnOrName, other: ColumnOrName) -> Column:
    diffs = F.zip_with(vector, other, lambda left, right: left - right)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    return np.array(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors with ``as_matrix`` and L2-normalize each row."""
    matrix = as_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
