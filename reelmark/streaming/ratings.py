"""Maintain the top-rated table from a stream of rating updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmark.functions.ratings import DEFAULT_THRESHOLDS, TopRatedThresholds
from reelmark.functions.time import SECONDS_PER_HOUR
from reelmark.jobs.ratings import RatingsStore
from reelmark.operators.joins import filter_by_batch_keys
from reelmark.operators.ranking import get_top_rated, with_weighted_rating
from reelmark.sources import schemas
from reelmark.sources.scratch import materialize
from reelmark.sources.stored_table import StoredTable
from reelmark.streaming.runner import StreamConfig


def top_rated_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the top-rated table. Every batch overwrites it, so old versions are retained for only an hour."""
    schema = schemas.extend_schema(
        schemas.TITLE_RATINGS, weighted_rating=schemas.DOUBLE
    )
    return StoredTable(spark, path, schema, retention_seconds=SECONDS_PER_HOUR)


def maintain_top_rated(
    updates: DataFrame,
    titles: DataFrame,
    ratings_store: RatingsStore,
    target: StoredTable,
    config: StreamConfig,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Merge each micro-batch into the stored ratings and refresh the top-rated table.

    Only titles in the batch are re-evaluated against the thresholds. All top-rated titles are
    rescored, since any change shifts the mean used in the weighted rating.
    """

    def get_qualifying_ratings(
        ratings_df: DataFrame, titles_df: DataFrame
    ) -> DataFrame:
        return get_top_rated(titles_df, ratings_df, thresholds).select(
            schemas.TITLE_RATINGS.names
        )

    def refresh_top_rated(batch_df: DataFrame, batch_label: str) -> None:
        ratings_store.merge(batch_df)
        unchanged = (
            target.read()
            .drop("weighted_rating")
            .join(batch_df.select("tconst").distinct(), "tconst", "left_anti")
        )
        reevaluated = get_qualifying_ratings(
            filter_by_batch_keys(ratings_store.read(), batch_df, ["tconst"]),
            filter_by_batch_keys(titles, batch_df, ["tconst"]),
        )
        target.replace(
            with_weighted_rating(
                materialize(unchanged.unionByName(reevaluated)), thresholds
            ),
            batch_label,
        )

    target.create(
        with_weighted_rating(
            get_qualifying_ratings(ratings_store.read(), titles), thresholds
        )
    )
    return config.for_each_batch(updates, refresh_top_rated)
