"""Compare a DataFrame with the result of a DuckDB query over the same warehouse."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmark.sources.schemas import TABLES


def get_reference_sql(plan: Callable) -> str | None:
    """Return the reference SQL (``<PLAN_NAME>_SQL``) defined in the plan's module, if any."""
    return getattr(sys.modules[plan.__module__], f"{plan.__name__.upper()}_SQL", None)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this shows the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query: str, warehouse_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{warehouse_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, warehouse_dir: str) -> list[tuple]:
    return _to_rows(run_sql(query, warehouse_dir))


def assert_matches_sql(actual: DataFrame, query: str, warehouse_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    assert_same_table(actual.toArrow(), run_sql(query, warehouse_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to about nine significant digits."""
    if isinstance(actual, DataFrame):
        actual = _to_rows(actual.toArrow())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        repr(value) if not hasattr(value, "timestamp") else str(value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6f}" for value in row if isinstance(value, float)
    ]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
