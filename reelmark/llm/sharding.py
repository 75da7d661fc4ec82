"""Uniform random shuffle of all rows into shards whose row counts differ by at most one.

Based on Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003). A transfer
matrix sampled from the hypergeometric distribution sets how many rows each source partition sends to each
target. Sources permute their rows and send those counts, then targets permute the rows they receive. A
target is a contiguous range of slots in one shard, so a shard can be much larger than a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.llm.arrays import find_runs
from reelmark.llm.frames import temp_column_name, sliced_udf

ROWS_PER_PARTITION = 10_000
# Above this limit partitions grow in size instead, which bounds the array of row counts sent to every task.
MAX_PARTITIONS = 65_536
_SPLITTING, _PERMUTING = 0, 1


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Remainder rows go to the first shards. Assignments depend only on row values and the arguments, not on
    input partitioning, so task retries are deterministic. Nulls are treated as ordinary values, and each
    duplicate row gets its own slot. Existing ``shard`` and ``slot`` columns are overwritten; all other
    columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_partitions = min(max(-(-df.count() // rows_per_partition), 1), MAX_PARTITIONS)
    hash_col = temp_column_name(df, "content")
    target_col = temp_column_name(df, "ticket")
    hashed_df = _with_content_hash(df, hash_col)
    source = F.pmod(F.col(hash_col), F.lit(num_partitions))
    counts = dict(hashed_df.groupBy(source).count().collect())
    source_sizes = np.array([counts.get(i, 0) for i in range(num_partitions)])

    rank = F.row_number().over(Window.partitionBy(source).orderBy(hash_col)) - 1
    assign_udf = sliced_udf(
        lambda: _make_target_assigner(source_sizes, num_shards, seed),
        "struct<shard: long, first_slot: long, lot: long>",
    )
    assigned_df = hashed_df.withColumn(
        target_col, F.struct(source.alias("source"), rank.alias("rank"))
    ).withColumn(target_col, assign_udf(F.col(target_col)))
    shard, first_slot, sort_key = (
        F.col(target_col)[name] for name in ("shard", "first_slot", "lot")
    )
    slot = (
        first_slot
        + F.row_number().over(
            Window.partitionBy(shard, first_slot).orderBy(sort_key, hash_col)
        )
        - 1
    )
    return assigned_df.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        hash_col, target_col
    )


def write_shards(df: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Shuffle the rows and write them as Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded_df = shuffle_into_shards(df, num_shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_transfer_counts(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return how many rows ``source`` sends to each target, from a random matrix with the given row and column sums.

    Target capacity is split recursively between the two halves of the source range. Each split has its
    own seed, so all tasks sample the same matrix without materializing it.
    """
    low, high = 0, len(source_sizes)
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, _SPLITTING, low, high])
        lower = draw_hypergeometric(rng, target_sizes, source_sizes[low:mid].sum())
        low, high, target_sizes = (
            (low, mid, lower) if source < mid else (mid, high, target_sizes - lower)
        )
    return target_sizes


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, count: int
) -> np.ndarray:
    """Sample ``count`` items without replacement and return the number drawn from each category.

    Supports populations of any size, whereas NumPy's sampler is limited to a billion items. Runs a
    Bernoulli trial per item and resamples to correct any surplus or shortfall. All items have the same
    selection probability, so every subset is equally likely.
    """
    drawn = np.zeros_like(population)
    while count:
        sample = rng.binomial(population, count / population.sum())
        if sample.sum() > count:
            population = sample
        else:
            drawn = drawn + sample
            population = population - sample
            count = count - sample.sum()
    return drawn


def _make_target_assigner(
    source_sizes: np.ndarray, num_shards: int, seed: int
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps a row's source and rank to its target and a random sort key within it."""
    targets_per_shard = -(-len(source_sizes) // num_shards)
    shard_sizes = (
        source_sizes.sum() + num_shards - 1 - np.arange(num_shards)
    ) // num_shards
    slot_bounds = (
        np.outer(shard_sizes, np.arange(targets_per_shard + 1)) // targets_per_shard
    )
    first_slots = slot_bounds[:, :-1].ravel()
    target_sizes = np.diff(slot_bounds).ravel()

    @lru_cache(maxsize=1)
    def get_assignments(source: int) -> np.ndarray:
        rng = np.random.default_rng([seed, _PERMUTING, source])
        targets = rng.permutation(
            np.arange(len(target_sizes)).repeat(
                sample_transfer_counts(source, source_sizes, target_sizes, seed)
            )
        )
        sort_keys = rng.integers(1 << 63, size=len(targets))
        return np.stack([targets // targets_per_shard, first_slots[targets], sort_keys])

    def assign_targets(positions: pa.Array) -> pa.Array:
        sources, ranks = (field.to_numpy() for field in positions.flatten())
        runs = zip(*find_runs(sources), strict=True)
        columns = np.hstack(
            [
                get_assignments(sources[start])[:, ranks[start : start + size]]
                for start, size in runs
            ]
        )
        return pa.StructArray.from_arrays(list(columns), ["shard", "first_slot", "lot"])

    return assign_targets


def _with_content_hash(df: DataFrame, hash_col: str) -> DataFrame:
    """Add a hash of all columns. Values are cast to string because Spark cannot hash every type."""
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    hash_inputs = [
        expr
        for alias in aliases
        for expr in (F.col(alias).isNull(), F.col(alias).cast("string"))
    ]
    return (
        df.toDF(*aliases)
        .select("*", F.xxhash64(*hash_inputs))
        .toDF(*df.columns, hash_col)
    )
