"""Hybrid tag and vector search for movies, using reciprocal rank fusion (Cormack et al., 2009)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelmark.functions.scores import COMPARISON_DECIMALS, score_sort_key
from reelmark.functions.tags import Vocabulary
from reelmark.functions.vectors import DIMENSIONS, unit_matrix
from reelmark.operators.hits import DEFAULT_HITS
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.ordering import top_n_per_key
from reelmark.operators.tag_overlap import find_top_matches
from reelmark.operators.tiles import (
    DEFAULT_TILE_LIMITS,
    ComparisonInput,
    TileLimits,
    compare_in_tiles,
)
from reelmark.operators.top_scores import top_k_columns, iter_row_chunks
from reelmark.operators.vector_search import (
    prepare_vector_searches,
    deduplicate_queries,
    join_hits_to_requests,
    get_searchable_points,
)
from reelmark.sources.schemas import DOUBLE, LONG, build_schema
from reelmark.sources.scratch import materialize

CANDIDATE_LIST_SIZE = 50
RANK_OFFSET = 60
_CANDIDATE_SCHEMA = build_schema(
    query_key=BinaryType(), movie_id=LONG, closeness=DOUBLE
)


def search(
    requests: DataFrame,
    catalog: DataFrame,
    points: DataFrame,
    vocabulary: Vocabulary,
    count: int = DEFAULT_HITS,
    num_candidates: int = CANDIDATE_LIST_SIZE,
    dimensions: int = DIMENSIONS,
    limits: TileLimits = DEFAULT_TILE_LIMITS,
) -> DataFrame:
    """Return the top movies for each request that has both a known tag and a valid vector.

    Movies are ranked separately by tag overlap and by the maximum cosine similarity of their points. Each
    ranking adds 1 / (60 + rank) to a movie's ``score``. Ties are broken by higher rating, then lower id.
    """
    tagged_requests = requests.withColumn(
        "query_mask", vocabulary.encode("query_tags")
    ).filter(F.col("query_mask") != 0)
    searches = prepare_vector_searches(tagged_requests, dimensions, "query_mask")
    queries = deduplicate_queries(searches)

    masks = queries.select(
        "query_key", "query_mask", F.lit(num_candidates).alias("depth")
    )
    tag_matches = find_top_matches(masks, catalog).select(
        "query_mask", "movie_id", F.col("hit_rank").alias("tag_rank")
    )
    tag_hits = lookup(
        masks, tag_matches, "query_mask", hot_keys=find_hot_keys(masks, "query_mask")
    )
    vector_hits = _find_nearest_movies(
        queries.drop("query_mask"), points, catalog, num_candidates, limits
    )
    candidates = materialize(
        tag_hits.unionByName(vector_hits, allowMissingColumns=True)
        .groupBy("query_key", "movie_id")
        .agg(
            F.min("tag_rank").alias("tag_rank"),
            F.min("vector_rank").alias("vector_rank"),
        )
    )
    rrf_score = sum(
        F.zeroifnull(1 / (RANK_OFFSET + F.col(rank_col)))
        for rank_col in ("tag_rank", "vector_rank")
    )
    hot_movie_keys = find_hot_keys(candidates, "movie_id")
    rated_candidates = lookup(
        candidates,
        catalog.select("movie_id", "rating"),
        "movie_id",
        hot_keys=hot_movie_keys,
    )
    order_by = [score_sort_key("score").desc(), F.desc("rating"), "movie_id"]
    hits = top_n_per_key(
        rated_candidates.withColumn("score", rrf_score),
        ["query_key"],
        order_by,
        count,
        "hit_rank",
    )
    return join_hits_to_requests(
        hits.select(
            "query_key", "hit_rank", "movie_id", "tag_rank", "vector_rank", "score"
        ),
        searches,
    )


def _find_nearest_movies(
    queries: DataFrame,
    points: DataFrame,
    catalog: DataFrame,
    count: int,
    limits: TileLimits,
) -> DataFrame:
    """Return the nearest catalog movies for each query.

    Per-tile top-k is sufficient: a movie in the global top-k is also in the top-k of the tile with its best point.
    """
    movie_points = get_searchable_points(points, "movie_id").dropna(subset="movie_id")
    catalog_points = materialize(
        lookup(
            movie_points,
            catalog,
            "movie_id",
            "left_semi",
            find_hot_keys(points, "movie_id"),
        )
    )
    inputs = ComparisonInput(queries, "query_key"), ComparisonInput(
        catalog_points, "point_id"
    )
    score_tile = partial(_score_movies_in_tile, count=count)
    candidates = compare_in_tiles(
        *inputs, score_tile, _CANDIDATE_SCHEMA, ["collection_name"], limits
    )
    movie_scores = candidates.groupBy("query_key", "movie_id").agg(
        F.max("closeness").alias("closeness")
    )
    return top_n_per_key(
        movie_scores,
        ["query_key"],
        [F.desc("closeness"), "movie_id"],
        count,
        "vector_rank",
    )


def _score_movies_in_tile(queries: pa.Table, points: pa.Table, count: int) -> dict:
    points = points.sort_by("movie_id")
    movie_ids, movie_offsets = np.unique(
        points["movie_id"].to_numpy(), return_index=True
    )
    query_matrix = unit_matrix(queries["vector"])
    point_matrix = unit_matrix(points["vector"]).T * 10.0**COMPARISON_DECIMALS
    top_k_per_chunk = [
        top_k_columns(
            np.rint(
                np.maximum.reduceat(
                    query_matrix[chunk] @ point_matrix, movie_offsets, axis=1
                )
            ),
            count,
        )
        for chunk in iter_row_chunks(len(query_matrix), len(points))
    ]
    movie_indices, similarities = map(
        np.concatenate, zip(*top_k_per_chunk, strict=True)
    )
    query_keys = queries["query_key"].take(
        np.arange(len(query_matrix)).repeat(movie_indices.shape[1])
    )
    return {
        "query_key": query_keys,
        "movie_id": movie_ids[movie_indices.ravel()],
        "closeness": similarities.ravel(),
    }
