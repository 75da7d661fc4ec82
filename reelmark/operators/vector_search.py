"""Exact nearest neighbor search by cosine similarity over the collections of a vector store."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelmark.functions.columns import digest
from reelmark.functions.scores import COMPARISON_DECIMALS, score_sort_key
from reelmark.functions.tags import Vocabulary, shared_tag_count
from reelmark.functions.text import is_blank
from reelmark.functions.vectors import (
    DIMENSIONS,
    is_nonzero_vector,
    is_valid_vector,
    resolve_collection_name,
    unit_matrix,
)
from reelmark.models.base import EmbeddingClient, Model
from reelmark.operators.embedding import embed_texts
from reelmark.operators.hits import (
    BLANK_QUERY,
    DEFAULT_HITS,
    ERROR_PREFIX,
    render_pages,
)
from reelmark.operators.joins import find_hot_keys, lookup, filter_by_batch_keys
from reelmark.operators.ordering import top_n_per_key
from reelmark.operators.tiles import (
    DEFAULT_TILE_LIMITS,
    ComparisonInput,
    TileLimits,
    compare_in_tiles,
)
from reelmark.operators.top_scores import TopKAccumulator, iter_row_chunks
from reelmark.sources.schemas import DOUBLE, LONG, build_schema
from reelmark.sources.scratch import materialize, materialize_with_count

CANDIDATE_SCHEMA = build_schema(query_key=BinaryType(), point_id=LONG, score=DOUBLE)
_POINTS_PER_MATRIX = 512


def query_key(*columns: str) -> Column:
    """Hash the columns into a deduplication key, so that identical queries run only once."""
    return digest(*columns).alias("query_key")


def prepare_vector_searches(
    requests: DataFrame, dimensions: int = DIMENSIONS, *extra_columns: str
) -> DataFrame:
    """Materialize the requests that have a valid ``vector``, adding a ``query_key`` shared by identical queries."""
    valid_requests = requests.filter(
        F.isnotnull("query_vector") & is_valid_vector("query_vector", dimensions)
    ).select(
        "request_id",
        resolve_collection_name("collection_name").alias("collection_name"),
        F.col("query_vector").alias("vector"),
        *extra_columns,
    )
    return materialize_with_count(
        valid_requests.select(
            "*", query_key("collection_name", "vector", *extra_columns)
        )
    )


def get_searchable_points(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the points that have a nonzero embedding, aliased as ``vector``."""
    nonzero_points = points.filter(is_nonzero_vector("embedding"))
    return nonzero_points.select(
        "point_id",
        "collection_name",
        F.col("embedding").alias("vector"),
        *extra_columns,
    )


def deduplicate_queries(searches: DataFrame) -> DataFrame:
    """Deduplicate the searches by ``query_key`` and materialize the result."""
    return materialize(searches.drop("request_id").dropDuplicates(["query_key"]))


def join_hits_to_requests(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each request to the hits for its query, salting hot keys."""
    request_keys = searches.select("request_id", "query_key").distinct()
    return lookup(
        request_keys, hits, "query_key", hot_keys=find_hot_keys(searches, "query_key")
    ).drop("query_key")


def rank_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Keep the top ``count`` candidates per query by score and add ``hit_rank``. Ties go to the lower ``point_id``."""
    ranked = top_n_per_key(
        candidates,
        ["query_key"],
        [score_sort_key("score").desc(), "point_id"],
        count,
        "hit_rank",
    )
    return ranked.select("query_key", "hit_rank", "point_id", "score")


def find_nearest_neighbors(
    queries: DataFrame,
    points: DataFrame,
    count: int,
    limits: TileLimits = DEFAULT_TILE_LIMITS,
) -> DataFrame:
    """Return, for each query, the ``count`` points in its collection with the highest cosine similarity.

    If the queries have a ``query_mask``, only points whose ``tag_mask`` overlaps it can match.
    """
    candidates = compare_in_tiles(
        ComparisonInput(queries, "query_key"),
        ComparisonInput(points, "point_id"),
        partial(_search_tile, count=count),
        CANDIDATE_SCHEMA,
        ["collection_name"],
        limits,
    )
    return rank_candidates(candidates, count)


def search(
    requests: DataFrame,
    points: DataFrame,
    count: int = DEFAULT_HITS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the nearest points and their ``payload`` for each request with a valid vector."""
    searches = prepare_vector_searches(requests, dimensions)
    return join_hits_to_requests(
        _search_with_payloads(searches, points, count), searches
    )


def search_pages(
    requests: DataFrame,
    points: DataFrame,
    count: int = DEFAULT_HITS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Render a result page for each request with a valid vector. Identical queries are rendered once."""
    searches = prepare_vector_searches(requests, dimensions)
    request_keys = searches.select("request_id", "query_key").distinct()
    return render_pages(
        request_keys, _search_with_payloads(searches, points, count), "query_key"
    ).drop("query_key")


def search_within_tags(
    requests: DataFrame,
    points: DataFrame,
    catalog: DataFrame,
    vocabulary: Vocabulary,
    count: int = DEFAULT_HITS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the nearest points whose catalog movie has at least one of the request's tags.

    Candidates are filtered by tag before ranking, so rare tags still return hits.
    """
    requests_with_masks = requests.withColumn(
        "query_mask", vocabulary.encode("query_tags")
    )
    searches = prepare_vector_searches(
        requests_with_masks, dimensions, "query_mask"
    ).filter(F.col("query_mask") != 0)
    movie_masks = catalog.filter(F.col("tag_mask") != 0).select("movie_id", "tag_mask")
    tagged_points = materialize(
        lookup(get_searchable_points(points, "movie_id"), movie_masks, "movie_id")
    )
    queries = deduplicate_queries(searches)
    hits = find_nearest_neighbors(queries, tagged_points, count).join(
        queries.select("query_key", "query_mask"), "query_key"
    )
    return join_hits_to_requests(
        _join_point_columns(hits, tagged_points, "movie_id", "tag_mask"), searches
    ).select(
        "request_id",
        "hit_rank",
        "point_id",
        "movie_id",
        shared_tag_count("query_mask", "tag_mask").alias("match_count"),
        "score",
    )


def search_texts(
    requests: DataFrame,
    points: DataFrame,
    embedder: Model[EmbeddingClient],
    count: int = DEFAULT_HITS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Embed each request's text and find its nearest points.

    A request without hits yields one row with ``hit_rank`` 0 and the reason in ``status``: "blank"
    (never sent to the embedder), "failed" (the embedder raised) or "no_hits".
    """
    searches, hits = _search_texts(requests, points, embedder, count, dimensions)
    status = (
        F.when(F.isnotnull("point_id"), "hit")
        .when(F.col("is_blank"), "blank")
        .when(F.isnotnull("error_kind"), "failed")
        .otherwise("no_hits")
    )
    return lookup(
        searches, hits, "query_key", "left", find_hot_keys(searches, "query_key")
    ).select(
        "request_id",
        F.zeroifnull("hit_rank").alias("hit_rank"),
        status.alias("status"),
        "point_id",
        "score",
    )


def text_search_pages(
    requests: DataFrame,
    points: DataFrame,
    embedder: Model[EmbeddingClient],
    count: int = DEFAULT_HITS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Render a result page for each text request, or a message if the text is blank or embedding fails."""
    searches, hits = _search_texts(requests, points, embedder, count, dimensions)
    page = F.when(F.col("is_blank"), BLANK_QUERY).otherwise(
        F.coalesce(F.concat(F.lit(ERROR_PREFIX), "error_kind"), "page")
    )
    pages = render_pages(
        searches, _join_point_columns(hits, points, "payload"), "query_key"
    )
    return pages.select("request_id", "hit_count", page.alias("page"))


def _search_texts(
    requests: DataFrame,
    points: DataFrame,
    embedder: Model[EmbeddingClient],
    count: int,
    dimensions: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the text requests, with ``is_blank`` and ``error_kind`` added, and the hits per ``query_key``."""
    text_requests = (
        requests.filter(F.isnotnull("query_text"))
        .select(
            "request_id",
            "query_text",
            resolve_collection_name("collection_name").alias("collection_name"),
        )
        .distinct()
        .select(
            "*",
            query_key("collection_name", "query_text"),
            is_blank("query_text").alias("is_blank"),
        )
    )
    embeddings = embed_texts(requests, "query_text", embedder, dimensions)
    hot_keys = find_hot_keys(requests.filter(F.isnotnull("query_text")), "query_text")
    searches = materialize_with_count(
        lookup(text_requests, embeddings, "query_text", "left", hot_keys).drop(
            "query_text"
        )
    )
    queries = deduplicate_queries(
        searches.filter(is_nonzero_vector("vector")).select(
            "query_key", "collection_name", "vector"
        )
    )
    return searches, find_nearest_neighbors(
        queries, get_searchable_points(points), count
    )


def _search_with_payloads(
    searches: DataFrame, points: DataFrame, count: int
) -> DataFrame:
    return _join_point_columns(
        find_nearest_neighbors(
            deduplicate_queries(searches), get_searchable_points(points), count
        ),
        points,
        "payload",
    )


def _join_point_columns(hits: DataFrame, points: DataFrame, *columns: str) -> DataFrame:
    """Join point columns to the hits. Materializing the hits tells Spark whether they are small enough to prefilter the points."""
    hits = materialize_with_count(hits)
    matched_points = filter_by_batch_keys(
        points.select("point_id", *columns), hits, ["point_id"]
    )
    return lookup(
        hits, matched_points, "point_id", hot_keys=find_hot_keys(hits, "point_id")
    )


class TileSearch:
    """Top-k search within one tile. Call ``compare`` on ranges of points, then ``candidates`` for the results."""

    def __init__(self, queries: pa.Table, points: pa.Table, count: int):
        self.query_keys = queries["query_key"]
        self.point_ids = points["point_id"]
        self.queries = unit_matrix(queries["vector"])
        self.points = unit_matrix(points["vector"])
        self.best = TopKAccumulator(queries.num_rows, count)
        self.masks = None
        if "query_mask" in queries.column_names:
            self.masks = queries["query_mask"].to_numpy(), points["tag_mask"].to_numpy()

    def compare(self, query_indices: np.ndarray, start: int, stop: int) -> None:
        for offset in range(start, stop, _POINTS_PER_MATRIX):
            point_slice = slice(offset, min(offset + _POINTS_PER_MATRIX, stop))
            scaled_points = self.points[point_slice].T * 10.0**COMPARISON_DECIMALS
            for chunk in iter_row_chunks(len(query_indices), scaled_points.shape[1]):
                row_indices = query_indices[chunk]
                scores = self.queries[row_indices] @ scaled_points
                if self.masks:
                    np.putmask(
                        scores,
                        (self.masks[0][row_indices, None] & self.masks[1][point_slice])
                        == 0,
                        -np.inf,
                    )
                self.best.offer(row_indices, offset, scores)

    def candidates(self) -> dict:
        query_indices, point_indices = self.best.pairs()
        similarities = np.einsum(
            "ij,ij->i", self.queries[query_indices], self.points[point_indices]
        )
        return {
            "query_key": self.query_keys.take(query_indices),
            "point_id": self.point_ids.take(point_indices),
            "score": similarities,
        }


def _search_tile(queries: pa.Table, points: pa.Table, count: int) -> dict:
    tile = TileSearch(queries, points.sort_by("point_id"), count)
    tile.compare(np.arange(queries.num_rows), 0, points.num_rows)
    return tile.candidates()
