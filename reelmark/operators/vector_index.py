"""Approximate nearest neighbor search by cosine similarity, using an inverted file (IVF) index per collection.

A collection of n points is clustered into about sqrt(n) cells by distributed k-means over all of its points.
Each query is compared only with the points in its nearest cells. The number of cells to probe is
calibrated per collection by running an exact search on a sample of the actual queries.
Nearby cells are grouped into shards, so a query is replicated once per shard instead of once per cell.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelmark.functions.vectors import (
    DIMENSIONS,
    is_nonzero_vector,
    l2_normalize,
    unit_matrix,
)
from reelmark.operators.hits import DEFAULT_HITS, exclude_self_matches
from reelmark.operators.joins import find_hot_keys, lookup, filter_by_batch_keys
from reelmark.operators.ordering import top_n_per_key
from reelmark.operators.tiles import (
    DEFAULT_TILE_LIMITS,
    ComparisonInput,
    TileLimits,
    compare_in_tiles,
)
from reelmark.operators.top_scores import top_k_columns, iter_row_chunks
from reelmark.operators.vector_search import (
    CANDIDATE_SCHEMA,
    TileSearch,
    prepare_vector_searches,
    join_hits_to_requests,
    find_nearest_neighbors,
    query_key,
    rank_candidates,
    get_searchable_points,
)
from reelmark.sources.schemas import LONG, STRING, extend_schema, build_schema
from reelmark.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_TRAINING_STEPS = 3
# Calibration runs an exact search on this factor times sqrt(q) of the q queries, which costs about as much as routing them all.
_CALIBRATION_FACTOR = 32
_ROUTED_PER_TILE = 16_384
_CELL_RANK_SCHEMA = build_schema(collection_name=STRING, rank=LONG)


@dataclass(frozen=True)
class IndexSettings:
    """IVF index settings. ``recall`` is the target recall and ``shard_points`` the typical number of points per shard."""

    recall: float = 0.97
    shard_points: int = 32_768
    tiles: TileLimits = DEFAULT_TILE_LIMITS


DEFAULT_INDEX_SETTINGS = IndexSettings()


def search(
    requests: DataFrame,
    points: DataFrame,
    count: int = DEFAULT_HITS,
    settings: IndexSettings = DEFAULT_INDEX_SETTINGS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return approximate nearest neighbors, with exact cosine scores, for each request with a valid vector."""
    searches = prepare_vector_searches(requests, dimensions)
    query_counts = searches.groupBy("query_key", "collection_name", "vector").agg(
        F.count("*").alias("askers")
    )
    queries = materialize_with_count(query_counts)
    candidate_points = materialize_with_count(
        _limit_duplicate_vectors(_with_vector_key(points), count).drop(
            "query_key", "copy"
        )
    )
    return join_hits_to_requests(
        find_approx_nearest_neighbors(queries, candidate_points, count, settings),
        searches,
    )


def neighbours(
    points: DataFrame,
    count: int = DEFAULT_HITS,
    settings: IndexSettings = DEFAULT_INDEX_SETTINGS,
) -> DataFrame:
    """Return the approximate nearest neighbors of each point within its own collection."""
    keyed_points = _with_vector_key(points)
    candidate_points = materialize(_limit_duplicate_vectors(keyed_points, count + 1))
    query_counts = keyed_points.groupBy("query_key").agg(F.count("*").alias("askers"))
    queries = materialize(
        candidate_points.filter(F.col("copy") == 1)
        .drop("point_id", "copy")
        .join(query_counts, "query_key")
    )
    hits = find_approx_nearest_neighbors(
        queries, candidate_points.drop("query_key", "copy"), count + 1, settings
    )
    return exclude_self_matches(
        keyed_points.select("point_id", "query_key"),
        hits,
        "query_key",
        "point_id",
        count,
    )


def find_approx_nearest_neighbors(
    queries: DataFrame, points: DataFrame, count: int, settings: IndexSettings
) -> DataFrame:
    """Return ``count`` approximate nearest neighbors per query, or the whole collection if it is smaller."""
    cells = train_cells(points, settings)
    assigned_points = materialize(
        _assign_nearest_cell(ComparisonInput(points, "point_id"), cells, settings)
    )
    nonempty_cells = materialize(
        filter_by_batch_keys(cells, assigned_points, ["collection_name", "cell"])
    )

    # Probing at least ``count`` non-empty cells guarantees enough candidates. Frequent queries probe more
    # cells, because a missed neighbor affects every request that shares the query.
    probe_count = F.greatest("probes", F.lit(count)) * (
        1 + F.floor(F.log2("askers") / 2)
    )
    calibrated_queries = _join_collection_stats(
        queries,
        _calibrate_probe_counts(
            queries, assigned_points, nonempty_cells, count, settings
        ),
    )
    routed_queries = _with_nearest_cells(
        ComparisonInput(
            calibrated_queries.withColumn("probes", probe_count), "query_key"
        ),
        nonempty_cells,
        settings,
    )
    shard_queries = (
        materialize(routed_queries)
        .withColumn("shard", F.explode(F.array_distinct("cells.shard")))
        .withColumn(
            "cells",
            F.filter("cells", lambda cell: cell["shard"] == F.col("shard"))["number"],
        )
    )
    candidates = compare_in_tiles(
        ComparisonInput(shard_queries, "query_key"),
        ComparisonInput(
            assigned_points.withColumns(
                {"shard": F.col("cell.shard"), "cell": F.col("cell.number")}
            ),
            "point_id",
        ),
        partial(_search_probed_cells, count=count),
        CANDIDATE_SCHEMA,
        ["collection_name", "shard"],
        settings.tiles,
    )
    return rank_candidates(candidates, count)


def train_cells(
    points: DataFrame, settings: IndexSettings = DEFAULT_INDEX_SETTINGS
) -> DataFrame:
    """Train and materialize each collection's cells. ``cell`` holds the shard and cell number, ``vector`` the centroid."""
    key_columns = ["collection_name", "cell"]
    initial_centroids = (
        _sample_per_collection(ComparisonInput(points, "point_id"), F.sqrt)
        .withColumnRenamed("point_id", "cell")
        .select(*key_columns, "vector")
    )
    cells, metrics = materialize_with_metrics(
        initial_centroids, dimensions=F.max(F.size("vector"))
    )
    centroid = F.array(
        *[F.sum(F.get("unit", dim)) for dim in range(metrics["dimensions"] or 1)]
    )
    for _ in range(_TRAINING_STEPS):
        assigned_points = _assign_nearest_cell(
            ComparisonInput(points, "point_id"), cells, settings
        ).withColumn("unit", l2_normalize("vector"))
        updated_centroids = assigned_points.groupBy(key_columns).agg(
            centroid.alias("centre")
        )
        # Keep the previous centroid if the cell is empty or its unit vectors sum to zero.
        vector = F.when(is_nonzero_vector("centre"), F.col("centre")).otherwise(
            F.col("vector")
        )
        cells = materialize_with_count(
            cells.join(updated_centroids, key_columns, "left").select(
                *key_columns, vector.alias("vector")
            )
        )

    # A collection with c cells has about c * c points.
    shards = materialize(
        _sample_per_collection(
            ComparisonInput(cells, "cell"),
            lambda cell_count: cell_count * cell_count / settings.shard_points,
        )
    )
    sharded_cells = _assign_nearest_cell(
        ComparisonInput(cells.withColumnRenamed("cell", "number"), "number"),
        shards,
        settings,
    )
    cell = F.struct(F.col("cell").alias("shard"), "number")
    return materialize(
        sharded_cells.select("collection_name", cell.alias("cell"), "vector")
    )


def _with_vector_key(points: DataFrame) -> DataFrame:
    return get_searchable_points(points).select(
        "*", query_key("collection_name", "vector")
    )


def _limit_duplicate_vectors(points: DataFrame, count: int) -> DataFrame:
    """Keep at most ``count`` copies of each vector. More would skew one cell and could never appear in a result."""
    return top_n_per_key(points, ["query_key"], ["point_id"], count, "copy")


def _sample_per_collection(
    source: ComparisonInput, sample_size_fn: Callable[[Column], Column]
) -> DataFrame:
    """Sample about ``sample_size_fn(size)`` rows per collection, and at least one, by hashing their IDs."""
    collection_stats = source.rows.groupBy("collection_name").agg(
        F.count("*").alias("size"), F.min(source.id_column).alias("first")
    )
    is_sampled = F.pmod(F.xxhash64(source.id_column, "size"), "size") < sample_size_fn(
        F.col("size")
    )
    rows_with_stats = _join_collection_stats(source.rows, collection_stats)
    return rows_with_stats.filter(
        is_sampled | (F.col(source.id_column) == F.col("first"))
    ).select(source.rows.columns)


def _join_collection_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    return lookup(
        df,
        materialize(stats),
        "collection_name",
        hot_keys=find_hot_keys(df, "collection_name"),
    )


def _calibrate_probe_counts(
    queries: DataFrame,
    assigned_points: DataFrame,
    cells: DataFrame,
    count: int,
    settings: IndexSettings,
) -> DataFrame:
    """Estimate, per collection, how many cells a query must probe to reach the target recall."""

    def rank_cells(block: pa.Table, centroids: pa.Table) -> dict:
        vectors = unit_matrix(block["vector"])
        centroid_vectors = unit_matrix(centroids["vector"])
        neighbor_cell_indices = pc.index_in(
            block["number"], pc.struct_field(centroids["cell"], "number")
        ).to_numpy()
        ranks = []
        for chunk in iter_row_chunks(len(vectors), len(centroid_vectors)):
            similarities = vectors[chunk] @ centroid_vectors.T
            ranks.append(
                (
                    similarities
                    >= np.take_along_axis(
                        similarities, neighbor_cell_indices[chunk, None], axis=1
                    )
                ).sum(axis=1)
            )
        return {
            "collection_name": block["collection_name"],
            "rank": np.concatenate(ranks),
        }

    sampled_queries = materialize(
        _sample_per_collection(
            ComparisonInput(queries, "query_key"),
            lambda query_count: _CALIBRATION_FACTOR * F.sqrt(query_count),
        )
    )
    exact_hits = find_nearest_neighbors(
        sampled_queries, assigned_points.drop("cell"), count, settings.tiles
    )
    ground_truth = materialize(
        lookup(
            exact_hits, assigned_points.select("point_id", "cell.number"), "point_id"
        ).join(sampled_queries, "query_key")
    )
    ranks = _score_against_cells(
        ComparisonInput(ground_truth, "query_key"),
        cells,
        rank_cells,
        _CELL_RANK_SCHEMA,
        settings,
    )
    return ranks.groupBy("collection_name").agg(
        F.ceil(F.percentile("rank", settings.recall)).alias("probes")
    )


def _assign_nearest_cell(
    source: ComparisonInput, cells: DataFrame, settings: IndexSettings
) -> DataFrame:
    routed_rows = _with_nearest_cells(
        replace(source, rows=source.rows.withColumn("probes", F.lit(1))),
        cells,
        settings,
    )
    return routed_rows.select(*source.rows.columns, F.col("cells")[0].alias("cell"))


def _with_nearest_cells(
    source: ComparisonInput, cells: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Add a ``cells`` column listing each row's nearest cells, up to its ``probes`` count."""

    def route_to_cells(block: pa.Table, centroids: pa.Table) -> dict:
        block, centroids = block.sort_by("probes"), centroids.sort_by("cell")
        vectors = unit_matrix(block["vector"])
        probe_counts = block["probes"].to_numpy().clip(max=len(centroids))
        centroid_vectors = unit_matrix(centroids["vector"])
        nearest_indices = np.concatenate(
            [
                _top_k_by_cosine(vectors[probe_counts == k], centroid_vectors, k)
                for k in np.unique(probe_counts)
            ],
            None,
        )
        offsets = pa.array(np.append(0, probe_counts.cumsum()), pa.int32())
        nearest_cells = pa.ListArray.from_arrays(
            offsets, centroids["cell"].combine_chunks().take(nearest_indices)
        )
        return {name: block[name] for name in block.column_names} | {
            "cells": nearest_cells
        }

    schema = extend_schema(
        source.rows.schema, cells=ArrayType(cells.schema["cell"].dataType)
    )
    return _score_against_cells(source, cells, route_to_cells, schema, settings)


def _score_against_cells(
    source: ComparisonInput,
    cells: DataFrame,
    score_tile: Callable,
    schema: StructType,
    settings: IndexSettings,
) -> DataFrame:
    """Run ``score_tile`` on each block of rows against all cells in its collection."""
    limits = replace(
        settings.tiles, max_queries=min(settings.tiles.max_queries, _ROUTED_PER_TILE)
    )
    centroids = ComparisonInput(cells, "cell")
    return compare_in_tiles(
        source,
        centroids,
        score_tile,
        schema,
        ["collection_name"],
        limits,
        split_items=False,
    )


def _top_k_by_cosine(matrix: np.ndarray, targets: np.ndarray, count: int) -> np.ndarray:
    """Return, for each row, the indices of the ``count`` targets with the highest cosine similarity."""
    chunks = iter_row_chunks(len(matrix), len(targets))
    return np.concatenate(
        [top_k_columns(matrix[chunk] @ targets.T, count)[0] for chunk in chunks]
    )


def _search_probed_cells(queries: pa.Table, points: pa.Table, count: int) -> dict:
    """Return each query's top candidates from its probed cells, scoring one cell at a time."""
    points = points.sort_by([("cell", "ascending"), ("point_id", "ascending")])
    cells_per_query = queries["cells"].combine_chunks()
    probed_cells = cells_per_query.flatten().to_numpy()
    sort_order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[sort_order]
    query_indices = pc.list_parent_indices(cells_per_query).to_numpy()[sort_order]

    tile = TileSearch(queries, points, count)
    for cell, start, size in zip(
        *np.unique(points["cell"].to_numpy(), return_index=True, return_counts=True)
    ):
        tile.compare(
            query_indices[slice(*np.searchsorted(probed_cells, [cell, cell + 1]))],
            start,
            start + size,
        )
    return tile.candidates()
