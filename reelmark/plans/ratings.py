"""Plans that apply and report on the ratings change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmark.jobs.ratings import RatingsStore, write_rating_history
from reelmark.operators.ranking import compare_top_rated
from reelmark.operators.rating_changes import apply_updates, rank_weekly_vote_gains
from reelmark.plans import sql
from reelmark.sources.scratch import scratch_path
from reelmark.sources.warehouse import Warehouse


def merge_rating_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all updates into a stored copy of the ratings and return the result."""
    tables = Warehouse(spark, folder)
    store = RatingsStore(spark, scratch_path(spark, "ratings")).create(tables.ratings)
    store.merge(tables.updates)
    return store.read()


MERGE_RATING_UPDATES_SQL = sql.CURRENT_RATINGS


def top_rated_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Identify movies that enter, leave or stay in the top-rated set, so only new entries are tagged."""
    tables = Warehouse(spark, folder)
    return compare_top_rated(
        tables.titles, tables.ratings, apply_updates(tables.ratings, tables.updates)
    )


UPDATED_TOP_RATED_SQL = f"""
SELECT tconst, average_rating, num_votes, {sql.weighted_rating('avg(average_rating) OVER ()')} AS weighted_rating
FROM title_basics JOIN ({sql.CURRENT_RATINGS}) USING (tconst) WHERE {sql.IS_TOP_RATED}"""
TOP_RATED_CHANGES_SQL = f"""
SELECT tconst,
       CASE WHEN old_score IS NULL THEN 'entered' WHEN weighted_rating IS NULL THEN 'left'
            ELSE 'stayed' END AS movement,
       old_score, weighted_rating AS new_score
FROM (SELECT tconst, {sql.weighted_rating('avg(average_rating) OVER ()')} AS old_score FROM ({sql.TOP_RATED}))
FULL JOIN ({UPDATED_TOP_RATED_SQL}) USING (tconst)"""


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an SCD Type 2 table with the validity interval of each rating per title."""
    return write_rating_history(
        Warehouse(spark, folder).updates, scratch_path(spark, "rating_history")
    )


RATING_HISTORY_SQL = """
WITH kept AS (
    SELECT DISTINCT ON (tconst, changed_at)
           tconst, changed_at, CASE WHEN NOT withdrawn THEN average_rating END AS rating
    FROM rating_updates ORDER BY update_id DESC),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY changed_at)
              - row_number() OVER (PARTITION BY tconst, rating ORDER BY changed_at) AS run
    FROM kept)
SELECT tconst, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY tconst ORDER BY min(changed_at)) AS valid_to,
       rating AS average_rating, count(*) AS updates
FROM runs GROUP BY tconst, rating, run"""


def trending_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty movies per week by votes gained."""
    tables = Warehouse(spark, folder)
    return rank_weekly_vote_gains(tables.titles, tables.ratings, tables.updates)


TRENDING_MOVIES_SQL = """
WITH weeks AS (
    SELECT tconst, date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start,
           last(num_votes ORDER BY changed_at, update_id) AS closing_votes
    FROM rating_updates JOIN title_basics USING (tconst)
    WHERE NOT withdrawn AND num_votes IS NOT NULL AND title_type = 'movie' GROUP BY ALL),
gains AS (
    SELECT *, closing_votes - coalesce(lag(closing_votes) OVER (PARTITION BY tconst ORDER BY week_start), num_votes, 0)
              AS votes_gained
    FROM weeks LEFT JOIN title_ratings USING (tconst))
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY votes_gained DESC, tconst)::INT AS trend_rank,
       tconst, closing_votes, votes_gained
FROM gains WHERE votes_gained > 0 QUALIFY trend_rank <= 20"""
