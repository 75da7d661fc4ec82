"""Maintain the ratings table from the rating change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.operators.rating_changes import drop_stale_updates, build_rating_periods
from reelmark.sources import schemas
from reelmark.sources.stored_table import StoredTable

_STORED_RATINGS_SCHEMA = schemas.extend_schema(
    schemas.TITLE_RATINGS,
    changed_at=schemas.TIMESTAMP,
    update_id=schemas.LONG,
    withdrawn=schemas.BOOLEAN,
)


class RatingsStore:
    """Ratings table with one row per title, versioned by the last update applied.

    A withdrawn rating is kept as a tombstone so that a late-arriving older update cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _STORED_RATINGS_SCHEMA, key=["tconst"])

    def create(self, ratings: DataFrame) -> RatingsStore:
        """Initialize the store from a ratings snapshot, unless it already exists."""
        default_metadata = {
            "changed_at": F.lit(None),
            "update_id": F.lit(None),
            "withdrawn": F.lit(False),
        }
        self.table.create(ratings.withColumns(default_metadata))
        return self

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates in one commit. Ordering, duplicates and batching do not affect the result."""
        self.table.merge(drop_stale_updates(updates, self.table.read()))

    def read(self) -> DataFrame:
        """Return the active ratings. ``changed_at`` is null for rows unchanged since the initial snapshot."""
        return (
            self.table.read().filter(~F.col("withdrawn")).drop("update_id", "withdrawn")
        )


def write_rating_history(updates: DataFrame, target: str) -> DataFrame:
    """Overwrite the table at ``target`` with each rating's validity period, and return its rows."""
    periods = build_rating_periods(updates)
    history = StoredTable(updates.sparkSession, target, periods.schema)
    history.replace(periods)
    return history.read()
