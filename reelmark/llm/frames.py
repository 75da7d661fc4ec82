"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.sources.scratch import materialize

SLICE_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def document_key_columns(key: str, text: str) -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when ids are null or duplicated."""
    return {"id": F.col(key), "checksum": F.xxhash64(text)}


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp = temp_column_name(df, "fields")
    temp_df = df.withColumn(temp, struct)
    return temp_df.withColumns(
        {name: F.col(temp)[name] for name in temp_df.schema[temp].dataType.names}
    ).drop(temp)


def join_results(
    df: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join per-row ``results`` to ``df``, avoiding column name collisions.

    ``join_keys`` maps the key columns of ``results`` to expressions over ``df``; the join is null-safe.
    The remaining columns of ``results`` are added, replacing any column of the same name.
    """
    aliases = {name: temp_column_name(df, name) for name in results.columns}
    conditions = [
        expr.eqNullSafe(F.col(aliases[name])) for name, expr in join_keys.items()
    ]
    joined = df.join(results.toDF(*aliases.values()), conditions, how)
    result_cols = {
        name: F.col(alias) for name, alias in aliases.items() if name not in join_keys
    }
    return joined.withColumns(result_cols).drop(*aliases.values())


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table with one row per key, using its ``rows`` count to find and salt hot keys."""
    return lookup(
        df,
        lookup_df.drop("rows"),
        key,
        how,
        find_hot_keys(lookup_df, key, row_count="rows"),
    )


def split_groups_by_weight(
    df: DataFrame, key: str, max_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each key's rows by ``id`` into parts with a total ``weight`` of up to about ``max_weight``.

    Returns the rows with a ``part`` column, and a table of all (key, part) pairs.
    """
    num_parts = F.ceil(F.sum("weight") / max_weight).alias("parts")
    groups = materialize(df.groupBy(key).agg(num_parts, F.count("*").alias("rows")))
    with_parts = salted_lookup(df, groups, key).withColumn(
        "part", F.pmod(F.xxhash64("id", key), F.col("parts"))
    )
    part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    return with_parts.drop("parts"), groups.select(key, part_ids)


def sliced_udf(
    make_func: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that is initialized once per task and processes slices of about 1 MB.

    Spark's Arrow batches hold up to 64 MB of text, with several copies in both the JVM and Python. Unless the
    limit is set explicitly, this lowers it for the rest of the session. The limit does not affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 7 * SLICE_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_func = cache(make_func)
        for batch in batches:
            yield from map(get_func(), split_batch(batch))

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def split_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Halve a batch until each slice is a single row or no larger than ``SLICE_BYTES``."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends, instead of waiting for garbage collection.

    This suits pipelines that materialize every step, since no step is recomputed.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
