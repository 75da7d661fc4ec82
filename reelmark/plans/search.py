"""Plans for tag searches and search log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.models.offline import keyword_tagger
from reelmark.operators import estimates, tag_search
from reelmark.operators.tag_overlap import find_top_matches
from reelmark.operators.tagging import Tagger
from reelmark.plans import sql
from reelmark.plans.tagging import WISHED_TAGS_SQL
from reelmark.sources.scratch import materialize
from reelmark.sources.warehouse import Warehouse

# A realistic visitor query with an out-of-vocabulary word, incorrect capitalisation and a duplicate tag.
EXAMPLE_QUERY = ["twisty", "talky", "taut", "Wry", "wistful", "taut", "grimy", "mayhem"]

_SEARCHES = f"""(
    SELECT request_id, visitor_id, {sql.mask('query_tags')} AS query_mask, coalesce(max_hits, 5) AS depth
    FROM {sql.REQUESTS}, {sql.WORD_LISTS} WHERE query_tags IS NOT NULL)"""


def _build_hits_sql(searches_sql: str) -> str:
    return f"""(
    SELECT *, bit_count(query_mask & tag_mask)::BIGINT AS match_count,
           row_number() OVER (PARTITION BY request_id ORDER BY match_count DESC, rating DESC, movie_id)::INT AS hit_rank
    FROM {searches_sql} JOIN movie_catalog ON query_mask & tag_mask <> 0 QUALIFY hit_rank <= depth)"""


def request_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bitmask and hit limit of each tag search that requests at least one hit."""
    tables = Warehouse(spark, folder)
    return tag_search.encode_search_requests(
        tables.requests, tables.vocabulary
    ).distinct()


REQUEST_MASKS_SQL = (
    f"SELECT request_id, query_mask, depth FROM {_SEARCHES} WHERE depth > 0"
)


def match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tags each catalog movie shares with the example query."""
    tables = Warehouse(spark, folder)
    return tag_search.with_match_count(
        tables.catalog, tables.vocabulary.mask_of(EXAMPLE_QUERY), min_match=0
    )


MATCH_COUNTS_SQL = f"""
SELECT movie_catalog.*, bit_count(tag_mask & {sql.mask(str(EXAMPLE_QUERY))})::BIGINT AS match_count
FROM movie_catalog, {sql.WORD_LISTS}"""


def matching_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog movies that share at least one tag with the example query."""
    tables = Warehouse(spark, folder)
    return tag_search.with_match_count(
        tables.catalog, tables.vocabulary.mask_of(EXAMPLE_QUERY)
    )


MATCHING_MOVIES_SQL = f"SELECT * FROM ({MATCH_COUNTS_SQL}) WHERE match_count > 0"


def ranked_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all hits for the example query to support pagination."""
    tables = Warehouse(spark, folder)
    return tag_search.rank_all_matches(tables.catalog, tables.vocabulary, EXAMPLE_QUERY)


RANKED_MATCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY match_count DESC, rating DESC, movie_id) AS hit_rank, * EXCLUDE (tag_mask)
FROM ({MATCHING_MOVIES_SQL})"""


def search_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five movies that share the most tags with the example query."""
    tables = Warehouse(spark, folder)
    return tag_search.search(tables.catalog, tables.vocabulary, EXAMPLE_QUERY)


SEARCH_BY_TAGS_SQL = f"SELECT * REPLACE (hit_rank::INT AS hit_rank) FROM ({RANKED_MATCHES_SQL}) WHERE hit_rank <= 5"


def search_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Build a serving cache of hits for each distinct query mask, up to its largest logged hit limit."""
    tables = Warehouse(spark, folder)
    searches = tag_search.encode_search_requests(tables.requests, tables.vocabulary)
    max_depth_per_mask = materialize(
        searches.groupBy("query_mask").agg(F.max("depth").alias("depth"))
    )
    return (
        find_top_matches(max_depth_per_mask, tables.catalog)
        .drop("depth")
        .withColumnRenamed("score", "match_count")
    )


SEARCH_CACHE_SQL = f"SELECT DISTINCT query_mask, hit_rank, movie_id, match_count FROM {_build_hits_sql(_SEARCHES)}"


def search_by_tags_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits for every logged tag search."""
    tables = Warehouse(spark, folder)
    return tag_search.search_batch(tables.requests, tables.catalog, tables.vocabulary)


SEARCH_BY_TAGS_BATCH_SQL = f"SELECT request_id, hit_rank, movie_id, title, match_count FROM {_build_hits_sql(_SEARCHES)}"


def search_with_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits for every logged tag search after trimming and lowercasing tags and resolving synonyms."""
    tables = Warehouse(spark, folder)
    normalized_requests = tag_search.with_normalized_tags(
        tables.requests, tables.synonyms
    )
    return tag_search.search_batch(
        normalized_requests, tables.catalog, tables.vocabulary
    )


_NORMALIZED_SEARCHES = f"""(
    SELECT request_id, {sql.mask(sql.replace_synonyms('tidied'))} AS query_mask, coalesce(max_hits, 5) AS depth
    FROM (SELECT *, list_transform(query_tags, lambda tag: lower({sql.strip('tag')})) AS tidied FROM {sql.REQUESTS}),
         {sql.WORD_LISTS})"""
SEARCH_WITH_SYNONYMS_SQL = f"""
SELECT request_id, hit_rank, movie_id, title, match_count FROM {_build_hits_sql(_NORMALIZED_SEARCHES)}"""


def recommend_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five movies per free-text request, extracting tags with the offline keyword model."""
    tables = Warehouse(spark, folder)
    tagger = Tagger(
        keyword_tagger(tables.vocabulary, tables.synonyms), tables.vocabulary
    )
    return tag_search.recommend(tables.requests, tables.catalog, tagger)


_TEXT_SEARCHES = f"(SELECT request_id, {sql.mask('wished')} AS query_mask, 5 AS depth FROM ({WISHED_TAGS_SQL}))"
RECOMMEND_FROM_TEXT_SQL = f"SELECT request_id, hit_rank, movie_id, title, match_count FROM {_build_hits_sql(_TEXT_SEARCHES)}"


def similar_movies_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    """For each movie, return the five other movies with the highest tag overlap."""
    return tag_search.find_similar_movies(Warehouse(spark, folder).catalog)


SIMILAR_MOVIES_BY_TAGS_SQL = """
SELECT a.movie_id,
       row_number() OVER (PARTITION BY a.movie_id
                          ORDER BY bit_count(a.tag_mask & b.tag_mask) DESC, b.rating DESC, b.movie_id)::INT AS hit_rank,
       b.movie_id AS similar_id, bit_count(a.tag_mask & b.tag_mask)::BIGINT AS match_count
FROM movie_catalog a JOIN movie_catalog b ON a.movie_id <> b.movie_id AND a.tag_mask & b.tag_mask <> 0
QUALIFY hit_rank <= 5"""


def search_by_rare_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits for every logged tag search, weighting tags by inverse document frequency (IDF)."""
    tables = Warehouse(spark, folder)
    return tag_search.search_by_rarity(
        tables.requests, tables.catalog, tables.vocabulary
    )


SEARCH_BY_RARE_TAGS_SQL = f"""
WITH weighted AS (
    SELECT *, ln(1 + (SELECT count(*) FROM movie_catalog WHERE tag_mask <> 0) / count(*) OVER (PARTITION BY tag))
              AS weight
    FROM {sql.MOVIE_TAGS}),
scored AS (
    SELECT request_id, coalesce(max_hits, 5) AS depth, movie_id, rating, sum(weight) AS score
    FROM (SELECT request_id, max_hits, unnest(list_distinct(query_tags)) AS tag FROM {sql.REQUESTS})
    JOIN weighted USING (tag) GROUP BY ALL)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, rating DESC, movie_id)::INT
           AS hit_rank,
       movie_id, score
FROM scored QUALIFY hit_rank <= depth"""


def search_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute catalog coverage for each requested tag combination."""
    tables = Warehouse(spark, folder)
    return tag_search.compute_coverage(
        tables.requests, tables.catalog, tables.vocabulary
    )


SEARCH_COVERAGE_SQL = f"""
SELECT query_mask, bit_count(query_mask)::INT AS tag_count, requests, count(movie_id) AS movies_any,
       count(*) FILTER (query_mask & tag_mask = query_mask) AS movies_all,
       coalesce(max(bit_count(query_mask & tag_mask)), 0)::INT AS best_match
FROM (SELECT query_mask, count(*) AS requests FROM {_SEARCHES} GROUP BY ALL)
LEFT JOIN movie_catalog ON query_mask & tag_mask <> 0 GROUP BY ALL"""


def movie_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count impressions per catalog movie across logged searches, including movies that never appear."""
    tables = Warehouse(spark, folder)
    return tag_search.compute_exposure(
        tables.requests, tables.catalog, tables.vocabulary
    )


MOVIE_EXPOSURE_SQL = f"""
SELECT movie_id, count(hit_rank) AS times_shown, count(*) FILTER (hit_rank = 1) AS times_first,
       count(DISTINCT visitor_id) AS visitors, avg(hit_rank) AS mean_rank
FROM movie_catalog LEFT JOIN {_build_hits_sql(_SEARCHES)} USING (movie_id) GROUP BY ALL"""


def approx_popular_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Find tag searches frequent enough to cache, with approximate counts."""
    tables = Warehouse(spark, folder)
    return estimates.estimate_popular_searches(tables.requests, tables.vocabulary)
