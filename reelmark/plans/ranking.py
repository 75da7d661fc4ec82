"""Plans for the ranking job, its intermediate steps and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.ratings import DEFAULT_THRESHOLDS
from reelmark.operators import estimates, quality, ranking
from reelmark.plans import sql
from reelmark.sources.scratch import materialize
from reelmark.sources.warehouse import Warehouse


def movie_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return titles whose type is exactly "movie", parsed into typed columns."""
    return ranking.parse_titles(
        Warehouse(spark, folder).titles.filter(DEFAULT_THRESHOLDS.has_type())
    )


TYPED_TITLES_SQL = f"""
SELECT tconst, {sql.null_if_missing('title_type')} AS title_type, {sql.null_if_missing('primary_title')} AS primary_title,
       {sql.year('start_year')} AS start_year, {sql.null_if_missing('genres')} AS genres
FROM title_basics"""
MOVIE_TITLES_SQL = f"{TYPED_TITLES_SQL} WHERE title_type = 'movie'"


def titles_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Left join titles to their ratings and vote counts, keeping unrated titles."""
    tables = Warehouse(spark, folder)
    return ranking.with_ratings(ranking.parse_titles(tables.titles), tables.ratings)


TITLES_WITH_RATINGS_SQL = (
    f"SELECT * FROM ({TYPED_TITLES_SQL}) LEFT JOIN title_ratings USING (tconst)"
)


def top_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return movies with an average rating above 7.0 and more than 10,000 votes."""
    tables = Warehouse(spark, folder)
    return ranking.get_top_rated(tables.titles, tables.ratings)


TOP_RATED_MOVIES_SQL = f"{TITLES_WITH_RATINGS_SQL} WHERE {sql.IS_TOP_RATED}"


def top_rated_with_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Left join top-rated movies to credits: one row per credit, or a single row for a movie with none."""
    credits = Warehouse(spark, folder).credits
    movies = materialize(
        ranking.with_credit_count(top_rated_movies(spark, folder), credits)
    )
    return ranking.with_credits(movies, credits)


TOP_RATED_WITH_CREDITS_SQL = f"""
SELECT movies.*, {sql.null_if_missing('nconst')} AS nconst, {sql.null_if_missing('category')} AS category,
       {sql.null_if_missing('job')} AS job, {sql.null_if_missing('characters')} AS characters
FROM ({TOP_RATED_MOVIES_SQL}) movies LEFT JOIN title_credits USING (tconst)"""


def prior_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prior mean for the weighted ratings of top-rated movies, per credit and per title."""
    movies = ranking.with_credit_count(
        top_rated_movies(spark, folder), Warehouse(spark, folder).credits
    )
    return movies.agg(
        ranking.mean_per_credit().alias("mean_per_credit"),
        F.avg("average_rating").alias("mean_per_title"),
    )


PRIOR_MEAN_SQL = f"""
SELECT (SELECT avg(average_rating) FROM ({TOP_RATED_WITH_CREDITS_SQL})) AS mean_per_credit,
       (SELECT avg(average_rating) FROM ({sql.TOP_RATED})) AS mean_per_title"""


def ranked_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ranking job's output from warehouse tables: top-rated movies, credits and weighted ratings."""
    tables = Warehouse(spark, folder)
    return ranking.rank_movies(tables.titles, tables.ratings, tables.credits)


RANKED_MOVIES_SQL = f"""
SELECT *, {sql.weighted_rating('avg(average_rating) OVER ()')} AS weighted_rating FROM ({TOP_RATED_WITH_CREDITS_SQL})"""


def top_rated_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all top-rated movies globally by weighted rating."""
    tables = Warehouse(spark, folder)
    return ranking.build_chart(tables.titles, tables.ratings)


TOP_RATED_CHART_SQL = f"""
SELECT row_number() OVER (ORDER BY round(weighted_rating, 9) DESC, num_votes DESC, tconst) AS chart_rank, *
FROM (SELECT * EXCLUDE (title_type, genres), {sql.weighted_rating('avg(average_rating) OVER ()')} AS weighted_rating
      FROM ({TOP_RATED_MOVIES_SQL}))"""


def top_rated_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten movies per genre by weighted rating."""
    tables = Warehouse(spark, folder)
    return ranking.get_top_movies_per_genre(tables.titles, tables.ratings)


TOP_RATED_BY_GENRE_SQL = f"""
WITH entries AS (SELECT *, unnest({sql.genres('genres')}) AS genre FROM ({TOP_RATED_MOVIES_SQL})),
scored AS (
    SELECT *, {sql.weighted_rating('avg(average_rating) OVER (PARTITION BY genre)')} AS weighted_rating FROM entries)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(weighted_rating, 9) DESC, num_votes DESC, tconst)::INT
           AS genre_rank,
       tconst, primary_title, weighted_rating
FROM scored QUALIFY genre_rank <= 10"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ranking job's output size and prior mean for twenty pairs of rating and vote thresholds."""
    tables = Warehouse(spark, folder)
    return ranking.sweep_thresholds(tables.titles, tables.ratings, tables.credits)


THRESHOLD_SWEEP_SQL = """
WITH movies AS (
    SELECT *, greatest((SELECT count(*) FROM title_credits c WHERE c.tconst = t.tconst), 1) AS n
    FROM title_basics t JOIN title_ratings USING (tconst) WHERE title_type = 'movie'),
pairs AS (
    SELECT min_rating::DECIMAL(3, 1) AS min_rating, min_votes::BIGINT AS min_votes
    FROM unnest([6.0, 6.5, 7.0, 7.5, 8.0]) r(min_rating), unnest([1000, 10000, 25000, 100000]) v(min_votes))
SELECT min_rating, min_votes, count(n) AS movies, coalesce(sum(n), 0)::BIGINT AS ranked_rows,
       avg(average_rating) AS mean_per_title, sum(average_rating * n) / sum(n) AS mean_per_credit
FROM pairs LEFT JOIN movies ON average_rating > min_rating AND num_votes > min_votes
GROUP BY ALL"""


def rating_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate title counts, votes and ratings by type and decade, with subtotals and a grand total."""
    tables = Warehouse(spark, folder)
    return ranking.roll_up_ratings(tables.titles, tables.ratings)


RATING_ROLLUP_SQL = f"""
WITH titles AS (
    SELECT coalesce({sql.null_if_missing('title_type')}, 'unknown') AS kind, average_rating, num_votes,
           CASE WHEN {sql.year('start_year')} IS NULL THEN 'unknown' ELSE left(start_year, 3) || '0s' END AS period
    FROM title_basics t
    LEFT JOIN title_ratings r ON t.tconst = r.tconst AND average_rating IS NOT NULL AND num_votes IS NOT NULL)
SELECT CASE WHEN kind IS NULL THEN 'total' WHEN period IS NULL THEN 'type' ELSE 'type_decade' END AS grain,
       coalesce(kind, 'all') AS title_type, coalesce(period, 'all') AS decade,
       count(*) AS titles, count(num_votes) AS rated, coalesce(sum(num_votes), 0)::BIGINT AS total_votes,
       avg(average_rating) AS mean_rating, sum(average_rating * num_votes) / sum(num_votes) AS vote_weighted_rating,
       count(*) FILTER (average_rating > 7.0 AND num_votes > 10000) AS above_thresholds
FROM titles GROUP BY ROLLUP (kind, period)"""


def title_year_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct movies with the same title and year; the catalog can store only one per key."""
    tables = Warehouse(spark, folder)
    return quality.find_title_year_collisions(tables.titles, tables.ratings)


TITLE_YEAR_COLLISIONS_SQL = f"""
SELECT tconst, primary_title AS title, start_year AS release_year, count(*) OVER namesakes AS group_size,
       coalesce({sql.IS_TOP_RATED}, false) AS is_top_rated,
       count(*) FILTER ({sql.IS_TOP_RATED}) OVER namesakes AS top_rated_in_group
FROM ({TITLES_WITH_RATINGS_SQL})
WHERE title_type = 'movie' AND primary_title IS NOT NULL AND start_year IS NOT NULL
WINDOW namesakes AS (PARTITION BY primary_title, start_year) QUALIFY group_size > 1"""


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate vote-count percentiles per title type to help choose a vote threshold."""
    tables = Warehouse(spark, folder)
    return estimates.estimate_vote_quantiles(tables.titles, tables.ratings)
