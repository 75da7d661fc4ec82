"""Deduplication, top-N selection and row numbering without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.columns import ColumnOrName, collection_literal
from reelmark.operators.joins import lookup
from reelmark.sources.scratch import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key. Each task keeps one row per key."""
    return _deduplicate_by_key(F.min_by, df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Each task keeps one row per key."""
    return _deduplicate_by_key(F.max_by, df, keys, order_by)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows for each key, numbered from 1 in ``rank_col``.

    For a small count, Spark applies a window group limit before the shuffle, so a hot key's rows never all
    land in one partition. Counts above that threshold fall back to numbering all rows in parallel.
    """
    if count <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = number_rows_per_key(materialize(df), keys, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= count).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Return the rows numbered consecutively from ``start``, and the row count. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialized, which keeps their numbers stable even if executors
    are lost later. Only the partition sizes are collected, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=start,
        )
    )
    row_index = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = sorted_df.withColumn(
        output_col,
        F.get(collection_literal(offsets, "array<bigint>"), partition_id) + row_index,
    )
    return numbered, sum(partition_sizes.values())


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number the rows of each key from 1, in parallel even for heavily skewed keys."""
    numbered, _ = number_rows(df, [*keys, *order_by], output_col)
    key_offsets = materialize(
        numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    )
    return (
        lookup(numbered, key_offsets, keys)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )


def next_id(df: DataFrame, id_col: str) -> int:
    """Return the smallest positive id greater than every value in ``id_col``."""
    return max(df.agg(F.max(id_col)).first()[0] or 0, 0) + 1


def _deduplicate_by_key(
    agg_fn, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(value_struct, F.struct(*order_by)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(df.columns)
