"""Quarantine storage that keeps rejected records for inspection."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from reelmark.sources import storage


def write_quarantine(df: DataFrame, quarantine_path: str, label: str = "") -> None:
    """Append ``df`` to the Parquet table at ``quarantine_path`` as a new ``batch`` partition.

    Writes are idempotent per ``label``, so a stream can safely replay a batch.
    """
    label = (
        label or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    partition_path = storage.join_uri(quarantine_path, f"batch={label}")
    if not storage.exists(
        df.sparkSession, storage.join_uri(partition_path, storage.FINISHED_MARKER)
    ):
        df.write.parquet(partition_path, mode="append")
