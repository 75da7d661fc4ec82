"""Query plans for vector search, embeddings and search result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.text import preview
from reelmark.jobs.embed import embed_collection
from reelmark.models.offline import hashing_embedder, keyword_tagger
from reelmark.operators import (
    hybrid_search,
    search_quality,
    vector_index,
    vector_search,
)
from reelmark.operators.embedding import embed_texts
from reelmark.operators.hits import format_hit_heading
from reelmark.operators.tagging import Tagger
from reelmark.plans import sql
from reelmark.sources.scratch import scratch_path
from reelmark.sources.warehouse import Warehouse

_SEARCHES = f"""(
    SELECT request_id, coalesce(nullif({sql.strip('collection_name')}, ''), 'movies') AS collection_name,
           list_resize(list_transform(query_vector, lambda x: coalesce(x, 0)::DOUBLE), 32, 0) AS direction,
           {sql.mask('query_tags')} AS query_mask
    FROM {sql.REQUESTS}, {sql.WORD_LISTS}
    WHERE len(query_vector) = 32 AND len(list_filter(query_vector, lambda x: isfinite(x))) = 32
      AND len(list_filter(query_vector, lambda x: x <> 0)) > 0)"""
_SCORED = f"""(
    SELECT *, list_cosine_similarity(direction, embedding::DOUBLE[]) AS score
    FROM {_SEARCHES} JOIN movie_vectors USING (collection_name)
    WHERE len(list_filter(embedding, lambda x: x <> 0)) > 0)"""
_HIT_RANK = "row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, point_id)::INT AS hit_rank"
_HITS = f"(SELECT *, {_HIT_RANK} FROM {_SCORED} QUALIFY hit_rank <= 5)"
_HEADING = "printf('**%d. Match (Score: %.4f)**', hit_rank, score)"
_PREVIEW = "CASE WHEN length(payload.content) > 200 THEN left(payload.content, 200) || '...' ELSE payload.content END"


def search_by_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar points for each query vector using exact search."""
    tables = Warehouse(spark, folder)
    hits = vector_search.search(tables.requests, tables.points)
    return hits.select("request_id", "hit_rank", "point_id", "score", "payload.title")


SEARCH_BY_VECTOR_SQL = (
    f"SELECT request_id, hit_rank, point_id, score, payload.title AS title FROM {_HITS}"
)


def search_by_vector_within_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest points for each query vector among movies that have a requested tag."""
    tables = Warehouse(spark, folder)
    return vector_search.search_within_tags(
        tables.requests, tables.points, tables.catalog, tables.vocabulary
    )


SEARCH_BY_VECTOR_WITHIN_TAGS_SQL = f"""
SELECT request_id, {_HIT_RANK}, point_id, movie_id, bit_count(query_mask & tag_mask)::BIGINT AS match_count, score
FROM {_SCORED} JOIN movie_catalog USING (movie_id) WHERE query_mask & tag_mask <> 0 QUALIFY hit_rank <= 5"""


def search_by_tags_and_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five movies per request by reciprocal rank fusion of tag and vector hits."""
    tables = Warehouse(spark, folder)
    return hybrid_search.search(
        tables.requests, tables.catalog, tables.points, tables.vocabulary
    )


SEARCH_BY_TAGS_AND_VECTOR_SQL = f"""
WITH by_tags AS (
    SELECT request_id, movie_id, row_number() OVER (
               PARTITION BY request_id ORDER BY bit_count(query_mask & tag_mask) DESC, rating DESC, movie_id
           )::INT AS tag_rank
    FROM {_SEARCHES} JOIN movie_catalog ON query_mask & tag_mask <> 0 QUALIFY tag_rank <= 50),
by_vector AS (
    SELECT request_id, movie_id,
           row_number() OVER (PARTITION BY request_id ORDER BY max(round(score, 9)) DESC, movie_id)::INT AS vector_rank
    FROM {_SCORED} SEMI JOIN movie_catalog USING (movie_id) WHERE query_mask <> 0
    GROUP BY request_id, movie_id QUALIFY vector_rank <= 50),
fused AS (
    SELECT *, coalesce(1 / (60 + tag_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
    FROM by_tags FULL JOIN by_vector USING (request_id, movie_id))
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, rating DESC, movie_id)::INT
           AS hit_rank,
       movie_id, tag_rank, vector_rank, score
FROM fused JOIN movie_catalog USING (movie_id) QUALIFY hit_rank <= 5"""


def evaluate_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate tag and embedding search for each text query, using the visitor's tags as ground truth."""
    tables = Warehouse(spark, folder)
    tagger = Tagger(
        keyword_tagger(tables.vocabulary, tables.synonyms), tables.vocabulary
    )
    return search_quality.evaluate(
        tables.requests, tables.catalog, tables.points, tagger, hashing_embedder()
    )


def semantic_search_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each request's text with the offline model and return the five nearest points."""
    tables = Warehouse(spark, folder)
    return vector_search.search_texts(
        tables.requests, tables.points, hashing_embedder()
    )


def content_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's content preview as shown on a result page."""
    return Warehouse(spark, folder).points.select(
        "point_id", preview("payload.content").alias("preview")
    )


CONTENT_PREVIEWS_SQL = f"SELECT point_id, {_PREVIEW} AS preview FROM movie_vectors"


def hit_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Format a heading with the rank and score of each vector hit."""
    tables = Warehouse(spark, folder)
    return vector_search.search(tables.requests, tables.points).select(
        "request_id", "point_id", format_hit_heading().alias("heading")
    )


HIT_HEADINGS_SQL = f"SELECT request_id, point_id, {_HEADING} AS heading FROM {_HITS}"


def render_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Render one result page per vector search with numbered hits, scores and truncated payloads."""
    tables = Warehouse(spark, folder)
    return vector_search.search_pages(tables.requests, tables.points)


RENDER_SEARCH_PAGES_SQL = f"""
WITH blocks AS (
    SELECT request_id, hit_rank, {_HEADING} || chr(10) || CASE WHEN payload IS NULL THEN '   Content: None' ELSE
               '   title: ' || coalesce(payload.title, 'None') || chr(10) ||
               '   release_year: ' || coalesce(payload.release_year::VARCHAR, 'None') || chr(10) ||
               '   content: ' || coalesce({_PREVIEW}, 'None') END || chr(10) AS block
    FROM {_HITS})
SELECT request_id, count(hit_rank)::INT AS hit_count,
       coalesce('🔍 **Search Results:**' || chr(10) || chr(10) || string_agg(block, chr(10) ORDER BY hit_rank),
                'No similar documents found.') AS page
FROM {_SEARCHES} LEFT JOIN blocks USING (request_id) GROUP BY request_id"""


def render_text_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Render a result page for each text query, showing its hits or the reason there are none."""
    tables = Warehouse(spark, folder)
    return vector_search.text_search_pages(
        tables.requests, tables.points, hashing_embedder()
    )


def embed_request_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each distinct request text with the offline model and return the non-zero components."""
    vectors = embed_texts(
        Warehouse(spark, folder).requests, "query_text", hashing_embedder()
    )
    return _explode_nonzero_components(vectors, "query_text", "vector")


def embed_movie_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the offline embedding of each point's text to a new collection and return the non-zero components."""
    points = Warehouse(spark, folder).points
    collection = embed_collection(
        points, scratch_path(spark, "vectors"), "word_hashes", hashing_embedder()
    )
    return _explode_nonzero_components(collection, "point_id", "embedding")


def approx_search_by_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Return five approximate nearest neighbours per query vector, using an index instead of brute-force search."""
    tables = Warehouse(spark, folder)
    return vector_index.search(tables.requests, tables.points)


def approx_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return five approximate nearest neighbours per stored point, using an index."""
    return vector_index.neighbours(Warehouse(spark, folder).points)


def _explode_nonzero_components(
    df: DataFrame, key_col: str, vector_col: str
) -> DataFrame:
    return df.select(
        key_col, F.posexplode(vector_col).alias("dimension", "component")
    ).filter(F.col("component") != 0)
