"""Sessionize each visitor's searches using an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.tags import tag_count
from reelmark.functions.time import gap_exceeds, time_bucket

SESSION_GAP_SECONDS = 30 * 60


def compute_session_changes(
    requests: DataFrame, sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the upserts and deletes (marked ``is_deleted``) that apply new requests to the stored ``sessions``.

    Requests have ``visitor_id``, ``requested_at`` and ``tag_mask``. They may arrive arbitrarily late and
    may bridge stored sessions, which are then merged.

    Requests in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated.
    The window then processes only a few rows per visitor and hour, even for a continuously active bot. Stored
    sessions are included only if they are within ``gap_seconds`` of the time range of the visitor's new requests.
    """
    partial_sessions = (
        requests.groupBy(
            "visitor_id", time_bucket("requested_at", gap_seconds).alias("slot")
        )
        .agg(
            F.min("requested_at").alias("session_start"),
            F.max("requested_at").alias("session_end"),
            F.count("*").alias("requests"),
            F.bit_or("tag_mask").alias("tag_mask"),
        )
        .drop("slot")
    )
    time_ranges = partial_sessions.groupBy("visitor_id").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    is_out_of_range = gap_exceeds(gap_seconds, "session_end", "first") | gap_exceeds(
        gap_seconds, "last", "session_start"
    )
    sessions_in_range = sessions.join(time_ranges, "visitor_id").filter(
        ~is_out_of_range
    )
    existing_sessions = sessions_in_range.select(
        *sessions.columns, F.col("session_start").alias("stored_start")
    )

    window = Window.partitionBy("visitor_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        existing_sessions.unionByName(partial_sessions, allowMissingColumns=True)
        .withColumn(
            "after_pause", gap_exceeds(gap_seconds, max_previous_end, "session_start")
        )
        .withColumn("session_no", F.count_if("after_pause").over(window))
        .groupBy("visitor_id", "session_no")
        .agg(
            F.min("session_start").alias("first_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.bit_or("tag_mask").alias("tag_mask"),
            F.collect_list("stored_start").alias("stored_starts"),
            F.bool_or(F.isnull("stored_start")).alias("has_changed"),
        )
        .filter("has_changed")
    )
    changes = merged.withColumn(
        "session_start",
        F.explode(F.array_union(F.array("first_start"), "stored_starts")),
    )
    return changes.select(
        *partial_sessions.columns,
        tag_count("tag_mask").alias("distinct_tags"),
        (F.col("session_start") != F.col("first_start")).alias("is_deleted"),
    )
