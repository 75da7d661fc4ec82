"""Find near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity t are sqrt(2 - 2t) apart, which gives the join's epsilon (``reach``).
Projecting onto principal axes never increases distances. The vectors are sorted by their cell in a grid of
width epsilon on the leading axes. Intervals of this sequence are then joined recursively, pruning pairs whose
bounding boxes are more than epsilon apart. Spark runs the recursion down to block pairs, and tasks finish it
locally. Leaf pairs are also pruned if their leading coordinates alone rule out any match.

The result is exact. Pruning effectiveness depends on the variance of the vectors along their leading axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.columns import digest
from reelmark.llm.frames import join_results, salted_lookup, sliced_udf, split_batch
from reelmark.operators.components import connected_components, union_nodes
from reelmark.operators.ordering import number_rows
from reelmark.operators.partitions import spread, get_task_count
from reelmark.sources.scratch import materialize, materialize_with_metrics

MIN_COSINE = 0.95
GRID_AXES = 8
BLOCK_BYTES = 32 << 20
_MIN_BLOCK_ROWS = 4_096
_ROW_OVERHEAD_BYTES = 128
_LEAF_ROWS = 256
_BRANCHING_FACTOR = 4
# PCA is fitted on at most this many leading dimensions, which bounds the size of the covariance matrix.
_FITTED_COMPONENTS = 1_024
_ROUNDING_MARGIN = 1e-7
# The fraction of principal axes kept in a sketch, and a bound on the rounding error of two sketches' dot product.
_SKETCH_FRACTION = 0.35
_SKETCH_MARGIN = 1e-4


def link_near_vectors(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    key: str = "vec_id",
    vector: str = "embedding",
    grid_axes: int = GRID_AXES,
    block_rows: int | None = None,
) -> DataFrame:
    """Link all pairs of vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the lowest id in the connected
    component) and ``kept`` (whether the row has that id), replacing any columns of the same names.

    A row is never linked if its id is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Identical vectors always are,
    including those of duplicate rows. ``grid_axes`` and ``block_rows`` (derived from the table size by
    default) do not affect the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    fingerprint = F.when(
        F.col(key).isNotNull() & _is_finite_nonzero(F.col(vector)), digest(vector)
    )
    valid_df = df.select(
        F.col(key).alias("id"),
        fingerprint.alias("digest"),
        F.col(vector).alias("vector"),
    ).dropna()
    distinct_vectors, metrics = materialize_with_metrics(
        valid_df.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.count("*").alias("rows"),
            F.first("vector").alias("vector"),
        ),
        components=F.max(F.size("vector")),
    )
    max_dim = metrics["components"] or 1
    pca_dim = min(max_dim, _FITTED_COMPONENTS)
    axes = _compute_principal_axes(
        distinct_vectors, pca_dim, max(grid_axes, ceil(_SKETCH_FRACTION * pca_dim))
    )
    reach = sqrt(2 - 2 * min_cosine) + _ROUNDING_MARGIN
    ordered_vectors, count = _assign_grid_positions(
        distinct_vectors, axes[:, :grid_axes], reach
    )
    block_rows = block_rows or _choose_block_size(
        count, max_dim, get_task_count(df.sparkSession)
    )
    blocks = ordered_vectors.drop("digest").withColumn(
        "block", F.floor(F.col("position") / block_rows)
    )
    pairs = _find_candidate_block_pairs(blocks, -(-count // block_rows), reach)
    matches = materialize(_join_blocks(blocks, pairs, axes, min_cosine, reach))

    link_counts = matches.groupBy("position").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    results_by_digest = materialize(
        ordered_vectors.join(link_counts, "position", "left")
        .join(components, "id", "left")
        .select(
            "digest",
            "rows",
            (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    linked_df = salted_lookup(
        valid_df.select("id", "digest").distinct(), results_by_digest, "digest"
    )
    return (
        join_results(df, linked_df, {"id": F.col(key), "digest": fingerprint})
        .withColumns(
            {
                "n_links": F.coalesce("n_links", F.lit(0)),
                "component_id": F.coalesce("component_id", key),
            }
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        (indices,) = (lengths == length).nonzero()
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .reshape(-1, length)
            .astype(np.float64)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _leading_components(vectors: pa.Array, count: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), count))
    for indices, unit_vectors in _normalize_vectors(vectors):
        matrix[indices, : unit_vectors.shape[1]] = unit_vectors[:, :count]
    return matrix


def _compute_principal_axes(vectors: DataFrame, dim: int, count: int) -> np.ndarray:
    """Run PCA over all vectors and return the top ``count`` principal axes as the columns of a matrix."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim + 1))
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch["vector"])
        ):
            augmented = np.column_stack(
                [_leading_components(chunk, dim), np.ones(len(chunk))]
            )
            sums += augmented.T @ augmented
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "sum": sums.flat[cells]})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_moments, "cell long, sum double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :count].copy()


def _assign_grid_positions(
    vectors: DataFrame, axes: np.ndarray, reach: float
) -> tuple[DataFrame, int]:
    """Add each vector's projected ``point`` and its ``position`` in grid order, and also return the row count."""

    def project(batch: pa.Array) -> pa.Array:
        # The first coordinate separates vectors of different dimensions by more than any possible epsilon.
        dim_offsets = 3.0 * pc.list_value_length(batch).to_numpy()
        points = np.column_stack(
            [dim_offsets, _leading_components(batch, len(axes)) @ axes]
        )
        return pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]).cast(
            pa.list_(pa.float64())
        )

    points = vectors.withColumn(
        "point", sliced_udf(lambda: project, "array<double>")(F.col("vector"))
    )
    cells = points.withColumn(
        "cell", F.transform("point", lambda coordinate: F.floor(coordinate / reach))
    )
    ordered_vectors, count = number_rows(
        cells, ["cell", "point", "digest"], "position", start=0
    )
    return ordered_vectors.drop("cell"), count


def _choose_block_size(count: int, dim: int, tasks: int) -> int:
    """Choose the largest block size, in rows, that fits ``BLOCK_BYTES`` and still gives every task a block pair.

    A vector is shuffled once per candidate block pair it belongs to, so fewer blocks mean less replication.
    """
    target_rows = -(-count // (isqrt(2 * tasks) + 1))
    max_rows = BLOCK_BYTES // (8 * dim + _ROW_OVERHEAD_BYTES)
    return max(min(max(target_rows, _MIN_BLOCK_ROWS), max_rows), 1)


def _find_candidate_block_pairs(
    blocks: DataFrame, count: int, reach: float
) -> DataFrame:
    """Find block pairs (``left`` <= ``right``) with bounding boxes within ``reach`` by subdividing intervals."""
    extents = materialize(
        blocks.select("block", F.posexplode("point").alias("axis", "at"))
        .groupBy("block", "axis")
        .agg(F.min("at").alias("low"), F.max("at").alias("high"))
    )
    gaps = F.zip_with(
        "left_box",
        "right_box",
        lambda a, b: F.greatest(a["low"] - b["high"], b["low"] - a["high"], F.lit(0.0)),
    )
    squared_distance = F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)
    pairs = blocks.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    span = _BRANCHING_FACTOR
    while span < count:
        span *= _BRANCHING_FACTOR
    while span := span // _BRANCHING_FACTOR:
        boxes = (
            extents.groupBy(F.floor(F.col("block") / span).alias("interval"), "axis")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy("interval")
            .agg(F.sort_array(F.collect_list(F.struct("axis", "low", "high"))))
        )
        for side in ("left", "right"):
            first_child = F.col(side) * _BRANCHING_FACTOR
            pairs = pairs.withColumn(
                side,
                F.explode(F.sequence(first_child, first_child + _BRANCHING_FACTOR - 1)),
            )
            pairs = pairs.join(boxes.toDF(side, f"{side}_box"), side)
        is_candidate = (F.col("left") <= F.col("right")) & (
            squared_distance <= reach * reach
        )
        pairs = (
            pairs.filter(is_candidate)
            .select("left", "right")
            .repartition("left", "right")
        )
    return pairs


def _join_blocks(
    blocks: DataFrame,
    pairs: DataFrame,
    axes: np.ndarray,
    min_cosine: float,
    reach: float,
) -> DataFrame:
    """Join each block pair, returning each matched vector's ``links`` count and union-find ``root`` in that pair."""

    def join_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        link_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        row_counts = table["rows"].to_numpy()
        for left, right, is_match in _iter_block_matches(
            table, key[0] == key[1], axes, min_cosine, reach
        ):
            link_counts[left] += is_match @ row_counts[right]
            link_counts[right] += row_counts[left] @ is_match
            left_indices, right_indices = (
                is_match & (roots[left, None] != roots[right])
            ).nonzero()
            union_nodes(roots, left[left_indices], right[right_indices])
        columns = {
            "position": table["position"],
            "id": table["id"],
            "links": link_counts,
        }
        return pa.table(columns | {"root": table["id"].take(roots)}).filter(
            link_counts > 0
        )

    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    id_type = dict(blocks.dtypes)["id"]
    schema = f"position long, id {id_type}, links long, root {id_type}"
    pair_vectors = spread(blocks.join(pair_blocks, "block"), "left", "right")
    return pair_vectors.groupBy("left", "right").applyInArrow(join_pair, schema)


def _iter_block_matches(
    table: pa.Table,
    is_self_join: bool,
    axes: np.ndarray,
    min_cosine: float,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left row indices, right row indices and their boolean match matrix. Each match is reported once."""
    points = (
        table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    blocks = table["block"].to_numpy()
    for indices, unit_vectors in _normalize_vectors(table["vector"].combine_chunks()):
        left_size = np.count_nonzero(blocks[indices] == blocks[0])
        intervals = range(left_size), range(
            0 if is_self_join else left_size, len(indices)
        )
        sketches = _compute_sketches(unit_vectors, axes)
        for left, right in _iter_candidate_leaf_pairs(
            points[indices], *intervals, reach
        ):
            if (sketches[left] @ sketches[right].T).max() < min_cosine - _SKETCH_MARGIN:
                continue
            is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            is_match = np.triu(is_match, 1) if left == right else is_match
            if is_match.any():
                yield indices[left], indices[right], is_match


def _compute_sketches(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return each vector's projection onto ``axes`` and its residual norm, in single precision.

    The dot product of two sketches is an upper bound on cosine similarity, since it treats the residuals as parallel.
    """
    projected = unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]
    residual_norm = np.sqrt((1 - np.square(projected).sum(axis=1)).clip(0))
    return np.column_stack([projected, residual_norm]).astype(np.float32)


def _iter_candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, reach: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals down to leaf size, pruning pairs that are more than ``reach`` apart."""

    @cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        interval_points = points[interval.start : interval.stop]
        return interval_points.min(axis=0), interval_points.max(axis=0)

    def split_interval(interval: range) -> list[range]:
        middle = len(interval) // 2
        return (
            [interval[:middle], interval[middle:]]
            if len(interval) > _LEAF_ROWS
            else [interval]
        )

    def traverse(first: range, second: range) -> Iterator[tuple[slice, slice]]:
        if not first or not second or first.start >= second.stop:
            return
        (first_low, first_high), (second_low, second_high) = get_bounding_box(
            first
        ), get_bounding_box(second)
        gaps = np.maximum(first_low - second_high, second_low - first_high).clip(0)
        if gaps @ gaps > reach * reach:
            return
        if max(len(first), len(second)) <= _LEAF_ROWS:
            yield slice(first.start, first.stop), slice(second.start, second.stop)
        else:
            for pair in product(split_interval(first), split_interval(second)):
                yield from traverse(*pair)

    return traverse(left, right)
