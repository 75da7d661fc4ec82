"""Top-k selection on score matrices within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Scores are computed in small chunks, so that they stay in the CPU cache.
_MATRIX_CELLS = 1 << 17
_MIN_MATRIX_ROWS = 16
_MAX_SCAN_DEPTH = 64


def iter_row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix of the given shape into cache-sized chunks."""
    chunk_size = max(_MIN_MATRIX_ROWS, _MATRIX_CELLS // num_columns)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def top_k_columns(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``count`` scores, breaking ties by lowest index.

    ``scores`` may be modified in place.
    """
    count = min(count, scores.shape[1])
    if count > _MAX_SCAN_DEPTH:
        columns = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        return columns, np.take_along_axis(scores, columns, axis=1)
    # A few vectorised scans for the maximum are much faster than sorting or partitioning.
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), count), np.int64)
    values = np.empty((len(scores), count), scores.dtype)
    for rank in range(count):
        best_columns = columns[:, rank] = scores.argmax(axis=1)
        values[:, rank] = scores[rows, best_columns]
        scores[rows, best_columns] = -np.inf
    return columns, values


class TopKAccumulator:
    """Tracks the running top-k ``items`` and their ``scores`` per query. Ties go to the item offered first."""

    def __init__(self, num_queries: int, count: int):
        self.scores = np.full((num_queries, count), -np.inf)
        self.items = np.zeros((num_queries, count), np.int64)

    def offer(self, rows: np.ndarray, item_offset: int, scores: np.ndarray) -> None:
        """Merge in the scores of the queries in ``rows`` for consecutive items, rounded to integers for comparison."""
        is_improved = np.rint(scores.max(axis=1)) > self.scores[rows, -1]
        if not is_improved.any():
            return
        rows = rows[is_improved]
        count = self.scores.shape[1]
        columns, self.scores[rows] = top_k_columns(
            np.rint(np.hstack([self.scores[rows], scores[is_improved]])), count
        )
        previous_items = np.take_along_axis(
            self.items[rows], np.minimum(columns, count - 1), axis=1
        )
        self.items[rows] = np.where(
            columns < count, previous_items, item_offset + columns - count
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and item indices of all populated top-k entries."""
        rows, ranks = np.nonzero(self.scores > -np.inf)
        return rows, self.items[rows, ranks]
