"""Query plans for tag usage in the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmark.functions.tags import mask_from_bit_string
from reelmark.operators import tag_statistics
from reelmark.plans import sql
from reelmark.sources.warehouse import Warehouse


def catalog_bit_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each catalog tag mask as a SQL ``BIT`` string and decode it back to a mask."""
    tables = Warehouse(spark, folder)
    encoded = tables.catalog.select(
        "movie_id", tables.vocabulary.bit_string("tag_mask").alias("bit_string")
    )
    return encoded.withColumn("tag_mask", mask_from_bit_string("bit_string"))


CATALOG_BIT_STRINGS_SQL = "SELECT movie_id, lpad(bin(tag_mask), 52, '0') AS bit_string, tag_mask FROM movie_catalog"


def catalog_tag_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index of movies per tag, ranked by descending rating."""
    tables = Warehouse(spark, folder)
    return tag_statistics.tag_index(tables.catalog, tables.vocabulary)


CATALOG_TAG_INDEX_SQL = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY rating DESC, movie_id) AS tag_rank, movie_id, title, rating
FROM {sql.MOVIE_TAGS}"""


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise tag co-occurrence metrics to help identify redundant tags."""
    tables = Warehouse(spark, folder)
    return tag_statistics.compute_cooccurrence(tables.catalog, tables.vocabulary)


TAG_COOCCURRENCE_SQL = f"""
WITH tags AS (SELECT movie_id, tag, tag_index, count(*) OVER (PARTITION BY tag) AS movies FROM {sql.MOVIE_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, a.movies AS movies_a, b.movies AS movies_b, count(*) AS movies_both,
       count(*) / (a.movies + b.movies - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT movie_id) FROM tags) / (a.movies * b.movies) AS lift
FROM tags a JOIN tags b ON a.movie_id = b.movie_id AND a.tag_index < b.tag_index GROUP BY 1, 2, 3, 4"""


def tag_supply_and_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and movies per word to find underserved tags and out-of-vocabulary words."""
    tables = Warehouse(spark, folder)
    return tag_statistics.count_requests_and_movies_per_tag(
        tables.catalog, tables.requests, tables.vocabulary
    )


TAG_SUPPLY_AND_DEMAND_SQL = f"""
WITH asked AS (SELECT DISTINCT request_id, unnest(query_tags) AS word FROM search_requests),
supply AS (
    SELECT tag AS word, count(movie_id) AS n
    FROM tag_vocabulary LEFT JOIN movie_catalog ON tag_mask & {sql.TAG_BIT} <> 0 GROUP BY ALL)
SELECT word, n IS NOT NULL AS is_tag, count(request_id) AS requests, coalesce(n, 0) AS movies
FROM asked FULL JOIN supply USING (word) WHERE word IS NOT NULL GROUP BY word, n"""


def tag_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the model-assigned tags of catalog movies for each genre in the source dump."""
    tables = Warehouse(spark, folder)
    return tag_statistics.build_genre_profile(
        tables.catalog, tables.titles, tables.vocabulary
    )


TAG_GENRE_PROFILE_SQL = f"""
WITH members AS (
    SELECT DISTINCT movie_id, unnest({sql.genres('genres')}) AS genre
    FROM movie_catalog JOIN title_basics ON title = primary_title AND release_year = {sql.year('start_year')}
    WHERE tag_mask <> 0 AND title_type = 'movie')
SELECT genre, tag, count(*) AS movies, count(*) / genre_size AS share, avg(rating::DOUBLE) AS mean_rating
FROM (SELECT *, count(*) OVER (PARTITION BY genre) AS genre_size FROM members) JOIN {sql.MOVIE_TAGS} USING (movie_id)
GROUP BY genre, tag, genre_size"""


def frequent_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent tag itemsets for use as browsing categories."""
    tables = Warehouse(spark, folder)
    return tag_statistics.find_frequent_itemsets(tables.catalog, tables.vocabulary)


FREQUENT_TAG_SETS_SQL = f"""
WITH RECURSIVE tagged AS (SELECT count(*) AS total FROM movie_catalog WHERE tag_mask <> 0),
sets(tags, bits, last_index, movies) AS (
    SELECT []::VARCHAR[], 0::BIGINT, -1::BIGINT, total FROM tagged
    UNION ALL
    SELECT list_append(tags, tag), bits | {sql.TAG_BIT}, tag_index, count(*)
    FROM sets JOIN {sql.MOVIE_TAGS} ON tag_index > last_index AND tag_mask & bits = bits
    GROUP BY ALL HAVING count(*) >= 3 AND 100 * count(*) >= (SELECT total FROM tagged))
SELECT array_to_string(tags, ',') AS tag_set, len(tags)::INT AS set_size, movies, movies / total AS support
FROM sets, tagged WHERE len(tags) >= 2"""
