"""Streaming jobs over the search log: search results, demand per tag, and visitor sessions.

The log delivers some requests twice. Each stream deduplicates by ``request_id`` in Spark's
state store. IDs are evenly distributed, so a high-volume visitor or query does not skew the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmark.functions.tags import Vocabulary
from reelmark.functions.time import SECONDS_PER_HOUR, gap_exceeds, utc_hour_start
from reelmark.operators.joins import filter_by_batch_keys
from reelmark.operators.sessions import SESSION_GAP_SECONDS, compute_session_changes
from reelmark.operators.tag_overlap import SubsetIndexCache
from reelmark.operators.tag_search import run_searches, encode_search_requests
from reelmark.sources.schemas import (
    INT,
    LONG,
    SEARCH_REQUESTS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from reelmark.sources.stored_table import StoredTable
from reelmark.streaming.runner import StreamConfig


def hits_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark,
        path,
        build_schema(request_id=LONG, hit_rank=INT, movie_id=LONG, match_count=LONG),
    )


def demand_table(spark: SparkSession, path: str) -> StoredTable:
    schema = build_schema(window_start=TIMESTAMP, tag=STRING, requests=LONG)
    return StoredTable(spark, path, schema, key=["window_start", "tag"])


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, SEARCH_REQUESTS)


def session_table(spark: SparkSession, path: str) -> StoredTable:
    schema = build_schema(
        visitor_id=LONG,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        requests=LONG,
        distinct_tags=INT,
        tag_mask=LONG,
    )
    return StoredTable(spark, path, schema, key=["visitor_id", "session_start"])


def serve_tag_searches(
    requests: DataFrame,
    catalog: DataFrame,
    vocabulary: Vocabulary,
    target: StoredTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Append the hits for each tag search to ``target``, dropping duplicate requests however late they arrive.

    The catalog is indexed when the first search arrives, and must not change while the stream runs.
    """
    index_cache = SubsetIndexCache(catalog.sparkSession)

    def append_hits(searches: DataFrame, batch_label: str) -> None:
        target.append(run_searches(searches, catalog, store=index_cache), batch_label)

    unique_searches = encode_search_requests(requests, vocabulary).dropDuplicates(
        ["request_id"]
    )
    return config.for_each_batch(unique_searches, append_hits, store=True)


def count_tag_demand(
    requests: DataFrame,
    vocabulary: Vocabulary,
    target: StoredTable,
    quarantine: StoredTable,
    config: StreamConfig,
    allowed_lateness_seconds: int = SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Maintain hourly request counts per tag, quarantining requests that lack an event time or were logged too late.

    No watermark is set, since it would silently drop requests from delayed files. Each batch writes
    only the counts it changes.
    """
    is_on_time = F.isnotnull("requested_at") & ~gap_exceeds(
        allowed_lateness_seconds, "requested_at", "logged_at"
    )

    def upsert_counts(batch_df: DataFrame, batch_label: str) -> None:
        quarantine.append(batch_df.filter(~is_on_time), batch_label)
        requested_tags = batch_df.filter(is_on_time).select(
            utc_hour_start("requested_at").alias("window_start"),
            F.explode(vocabulary.known("query_tags")).alias("tag"),
            F.lit(1).alias("requests"),
        )
        existing_counts = filter_by_batch_keys(
            target.read(), requested_tags, target.key
        )
        target.merge(
            existing_counts.unionByName(requested_tags)
            .groupBy(target.key)
            .agg(F.sum("requests").alias("requests")),
            batch_label,
        )

    unique_requests = requests.dropDuplicates(["request_id"])
    return config.for_each_batch(unique_requests, upsert_counts, store=True)


def sessionize_requests(
    requests: DataFrame,
    vocabulary: Vocabulary,
    target: StoredTable,
    config: StreamConfig,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain each visitor's sessions in ``target``, including open sessions.

    Spark's session windows require a watermark and would drop late requests. The target table holds
    the state instead, so an arbitrarily late request can extend a session or merge two sessions.
    """

    def merge_sessions(batch_df: DataFrame, batch_label: str) -> None:
        target.merge(
            compute_session_changes(batch_df, target.read(), gap_seconds), batch_label
        )

    unique_requests = (
        requests.dropna(subset=["visitor_id", "requested_at"])
        .select(
            "request_id",
            "visitor_id",
            "requested_at",
            vocabulary.encode("query_tags").alias("tag_mask"),
        )
        .dropDuplicates(["request_id"])
    )
    return config.for_each_batch(unique_requests, merge_sessions, store=True)
