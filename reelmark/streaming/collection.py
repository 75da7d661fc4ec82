"""Sync a vector collection from a stream of catalog changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmark.jobs.collection import SyncedCollection
from reelmark.streaming.runner import StreamConfig


def sync_collection(
    changes: DataFrame, collection: SyncedCollection, config: StreamConfig
) -> StreamingQuery:
    """Embed, update and delete points for each micro-batch. Replays are idempotent."""
    return config.for_each_batch(
        changes, lambda batch_df, _: collection.apply(batch_df), store=True
    )
