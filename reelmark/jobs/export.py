"""CSV exports for use outside Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmark.functions.text import missing_to_null
from reelmark.operators.filters import RowPredicate, filter_then_select
from reelmark.sources.delimited import read_csv_export, write_csv

ANSWER_COLUMNS = (
    "answer_id",
    "title",
    "release_year",
    "answered_at",
    "first_answer",
    "final_answer",
)


def export_csv(df: DataFrame, target: str, single_file: bool = False) -> DataFrame:
    """Overwrite ``target`` with ``df`` as CSV, then read the export back and return it."""
    write_csv(df, target, single_file)
    return read_csv_export(df.sparkSession, target, df.schema)


def export_filtered(
    raw_df: DataFrame, predicate: RowPredicate, columns: Sequence[str], target: str
) -> DataFrame:
    """Export the dump rows that match ``predicate``, converting missing-value markers to null."""
    filtered = filter_then_select(raw_df, predicate, columns)
    cleaned = filtered.withColumns(
        {
            name: missing_to_null(name)
            for name, dtype in filtered.dtypes
            if dtype == "string"
        }
    )
    return export_csv(cleaned, target)


def export_answers(answer_log: DataFrame, target: str) -> DataFrame:
    """Export the model's answer log. Its text columns may contain arbitrary characters."""
    return export_csv(answer_log.select(*ANSWER_COLUMNS), target)
