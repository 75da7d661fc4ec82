"""Compare many queries with many items without ever producing a row per pair.

Both sides are hash-partitioned into blocks of bounded size. Each tile (one query block paired with
one item block) is scored as a matrix inside a task and returns only a few rows per query. Blocks are
assigned by id, so a skewed group is simply split into more tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmark.operators.joins import HOT_KEY_ROWS, find_hot_keys, lookup
from reelmark.operators.partitions import get_task_count
from reelmark.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class TileLimits:
    """Tile size limits. A tile's rows must fit in task memory, and its pair count determines task runtime."""

    max_queries: int = 131_072
    max_items: int = 131_072
    min_pairs: int = 1 << 22
    max_pairs: int = 1 << 32


DEFAULT_TILE_LIMITS = TileLimits()


@dataclass(frozen=True)
class ComparisonInput:
    """One side of a comparison: a DataFrame and its id column."""

    rows: DataFrame
    id_column: str


def compare_in_tiles(
    queries: ComparisonInput,
    items: ComparisonInput,
    score_tile: Callable[[pa.Table, pa.Table], dict],
    schema: StructType,
    group_keys: Sequence[str],
    limits: TileLimits = DEFAULT_TILE_LIMITS,
    split_items: bool = True,
) -> DataFrame:
    """Apply ``score_tile`` so that each query-item pair with equal ``group_keys`` is scored in exactly one tile.

    ``score_tile`` returns the columns of ``schema`` by name. With ``split_items=False``, every tile contains all
    of its group's items, so the item count per group must be small.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not item_block.num_rows:
            return arrow_schema.empty_table()
        return pa.table(score_tile(query_block, item_block), schema=arrow_schema)

    return _cogroup_tiles(queries, items, group_keys, limits, split_items).applyInArrow(
        process_tile, schema
    )


def _cogroup_tiles(
    queries: ComparisonInput,
    items: ComparisonInput,
    group_keys: Sequence[str],
    limits: TileLimits,
    split_items: bool,
) -> PandasCogroupedOps:
    spark = queries.rows.sparkSession
    group_sizes, metrics = materialize_with_metrics(
        _compute_group_sizes(queries.rows, items.rows, group_keys),
        pairs=F.sum(F.col("queries").cast("double") * F.col("items")),
        most_rows=F.max(F.greatest("queries", "items")),
    )
    num_pairs = metrics["pairs"] or 0
    num_cores = spark.sparkContext.defaultParallelism
    block_counts = _compute_block_counts(
        min(max(num_pairs / num_cores, limits.min_pairs), limits.max_pairs),
        limits,
        split_items,
    )
    is_large_workload = num_pairs > num_cores * limits.min_pairs
    # A tile's cost depends on its pair count, not its size in bytes, so assign tiles to tasks round-robin.
    num_tasks = (
        max(get_task_count(spark), 4 * num_cores) if is_large_workload else num_cores
    )
    task_offset = F.hash(*group_keys) if group_keys else F.lit(0)
    tile_index = (
        task_offset
        + F.col("query_block") * block_counts["item_block"]
        + F.col("item_block")
    )
    task_id = F.pmod(tile_index, F.lit(num_tasks)).cast("int").alias("task")

    def group_by_tile(
        side: ComparisonInput,
        count_column: str,
        block_column: str,
        other_block_column: str,
    ) -> GroupedData:
        has_hot_keys = (metrics["most_rows"] or 0) > HOT_KEY_ROWS
        hot_keys = (
            find_hot_keys(group_sizes, *group_keys, row_count=count_column)
            if has_hot_keys
            else ()
        )
        rows = lookup(side.rows, group_sizes, group_keys, hot_keys=hot_keys)
        return (
            rows.withColumn(
                block_column,
                F.pmod(F.xxhash64(side.id_column), block_counts[block_column]),
            )
            .withColumn(
                other_block_column,
                F.explode(F.sequence(F.lit(0), block_counts[other_block_column] - 1)),
            )
            # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
            .select(
                *[F.col(name).alias(name) for name in side.rows.columns],
                block_column,
                other_block_column,
                task_id,
            )
            .repartitionById(num_tasks, "task")
            .groupBy("task", "query_block", "item_block", *group_keys)
        )

    query_tiles = group_by_tile(queries, "queries", "query_block", "item_block")
    return query_tiles.cogroup(
        group_by_tile(items, "items", "item_block", "query_block")
    )


def _compute_group_sizes(
    queries: DataFrame, items: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count the ``queries`` and ``items`` in each group that has both."""
    return (
        queries.select(*group_keys, F.lit(True).alias("is_query"))
        .union(items.select(*group_keys, F.lit(False)))
        .groupBy(*group_keys)
        .agg(
            F.count_if("is_query").alias("queries"),
            F.count_if(~F.col("is_query")).alias("items"),
        )
        .where((F.col("queries") > 0) & (F.col("items") > 0))
    )


def _compute_block_counts(
    pairs_per_tile: float, limits: TileLimits, split_items: bool
) -> dict[str, Column]:
    """Compute how many blocks to split a group's ``queries`` and ``items`` into.

    Tiles are as large as possible while keeping every core busy, since each row is replicated once per block
    of the other side. They favour items over queries, since each item block adds candidates to merge.
    """
    num_queries = F.col("queries")
    num_items = F.col("items")
    items_per_tile = (
        F.least(num_items, F.lit(min(limits.max_items, 2 * math.sqrt(pairs_per_tile))))
        if split_items
        else num_items
    )
    num_item_blocks = F.ceil(num_items / items_per_tile)
    queries_per_tile = F.least(
        F.lit(limits.max_queries),
        F.ceil(float(pairs_per_tile) * num_item_blocks / num_items),
    )
    return {
        "query_block": F.ceil(num_queries / queries_per_tile),
        "item_block": num_item_blocks,
    }
