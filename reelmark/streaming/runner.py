"""Streaming file sources and shared configuration for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reelmark.sources.json_lines import select_text_lines
from reelmark.sources.scratch import materialize, scratch_scope

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval (such as "1 minute") for a streaming query.

    Without an interval, the query processes all available files and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
        store: bool = False,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``handler``, with a label that is stable across replays.

        ``store`` materializes the batch first and skips it if empty. Set it when the handler reads a
        stateful batch more than once or only partially, so that the state is updated exactly once.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint restarts batch IDs at 0, but its new query ID keeps labels unique.
            batch_label = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            with scratch_scope(spark):
                df = materialize(batch_df, spark) if store else batch_df
                if not (store and df.isEmpty()):
                    handler(df, batch_label)

        return self.start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files as they arrive in a directory or its subdirectories, oldest file first."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return select_text_lines(reader.text(input_dir))
