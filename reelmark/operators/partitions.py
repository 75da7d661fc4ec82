"""Partition and batch sizing for workloads whose cost is not reflected in their input size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores before a step that multiplies rows. Spark will not coalesce these partitions."""
    return df.repartition(get_task_count(df.sparkSession), *keys)


def rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Regroup a task's Arrow batches into tables of about ``target_rows`` rows, regardless of partition size."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, target_rows):
            buffer.append(batch.slice(offset, target_rows))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= target_rows:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
