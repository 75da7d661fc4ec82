"""Compute hourly health metrics for the tagging model from its streaming answer log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmark.functions.tags import Vocabulary, is_valid_answer
from reelmark.functions.text import parse_distinct_items
from reelmark.operators.answers import has_failed
from reelmark.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from reelmark.sources.stored_table import StoredTable
from reelmark.streaming.runner import StreamConfig

_HEALTH_SCHEMA = build_schema(
    model_name=STRING,
    window_start=TIMESTAMP,
    attempts=LONG,
    failures=LONG,
    invalid_answers=LONG,
    mean_latency_ms=DOUBLE,
    max_latency_ms=LONG,
)


def health_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _HEALTH_SCHEMA, key=["model_name", "window_start"])


def monitor_model_health(
    answers: DataFrame,
    vocabulary: Vocabulary,
    target: StoredTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert each model's hourly attempts, failures, invalid answers and latency into ``target``.

    No watermark is set, because each answer must be counted once even if it is late or duplicated.
    The deduplication state holds one ID per answer, distributed evenly across partitions. Each batch
    writes only the hourly windows it changed.
    """
    attempts = answers.withColumn("items", parse_distinct_items("final_answer")).select(
        "answer_id",
        "model_name",
        "answered_at",
        "latency_ms",
        has_failed().alias("failed"),
        is_valid_answer("items", vocabulary).alias("is_valid"),
    )
    hourly_metrics = (
        attempts.dropDuplicates(["answer_id"])
        .groupBy("model_name", F.window("answered_at", "1 hour"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failures"),
            F.count_if(~F.col("failed") & ~F.col("is_valid")).alias("invalid_answers"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return config.for_each_batch(
        hourly_metrics, lambda batch_df, _: target.merge(batch_df), mode="update"
    )
