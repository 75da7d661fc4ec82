"""Filter rows with caller-supplied predicates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelmark.sources.delimited import require_columns

RowPredicate = Column | Callable[[Mapping[str, Any]], Any]


class _AccessTrackingRow(Mapping):
    """A row mapping that tracks whether any null was read and whether the last column accessed was missing."""

    def __init__(self, values: dict[str, Any]):
        self._values = values
        self.gave_null = self.lacked_column = False

    def __getitem__(self, column: str) -> Any:
        self.lacked_column = column not in self._values
        self.gave_null |= self._values[column] is None
        return self._values[column]

    def __contains__(self, column: object) -> bool:
        return column in self._values

    def __iter__(self) -> Iterator[str]:
        return iter(self._values)

    def __len__(self) -> int:
        return len(self._values)


def filter_then_select(
    df: DataFrame, predicate: RowPredicate, columns: Sequence[str]
) -> DataFrame:
    """Filter rows by ``predicate``, then select ``columns`` in the given order.

    The predicate can use any input column, selected or not. Prefer a column expression, which runs in
    the JVM and can be pushed down to the scan. A Python function receives each row as a mapping with
    ``None`` for null. Following SQL null semantics, a row is dropped if the predicate returns null or
    raises after reading a null value. Any other exception, such as from a mistyped column name, fails the job.
    """
    require_columns(df.columns, columns, "The input")
    columns = list(columns)
    if isinstance(predicate, Column):
        return df.filter(predicate).select(columns)

    def evaluate_predicate(values: dict[str, Any]) -> bool:
        row = _AccessTrackingRow(values)
        try:
            return bool(predicate(row))
        except Exception:
            if row.gave_null and not row.lacked_column:
                return False
            raise

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(columns).filter(
                pa.array(map(evaluate_predicate, batch.to_pylist()), pa.bool_())
            )

    return df.mapInArrow(filter_batches, df.select(columns).schema)
