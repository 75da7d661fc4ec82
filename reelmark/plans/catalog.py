"""Plans for the catalog load and its individual steps, catalog maintenance and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.tags import Vocabulary
from reelmark.jobs.catalog import Catalog, TaggedBatch
from reelmark.operators import catalog, catalog_reports
from reelmark.operators.ordering import next_id, number_rows
from reelmark.operators.ranking import score_movies, get_top_rated
from reelmark.plans import sql
from reelmark.plans.ranking import RANKED_MOVIES_SQL
from reelmark.sources import schemas
from reelmark.sources.scratch import scratch_path
from reelmark.sources.warehouse import Warehouse


def line_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejection reason for each tagged line, or null if the line is valid."""
    return _checked_lines(spark, folder).select("line_id", "refusal")


LINE_REFUSALS_SQL = f"SELECT line_id, refusal FROM ({sql.CHECKED_LINES})"


def lines_as_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert valid tagged lines to the catalog schema."""
    valid_lines = catalog.filter_valid_lines(_checked_lines(spark, folder))
    return catalog.to_catalog_rows(
        valid_lines, Warehouse(spark, folder).vocabulary, "line_id"
    )


LINES_AS_CATALOG_ROWS_SQL = sql.VALID_LINES


def first_line_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first valid line per title and year, since the input repeats each movie once per credit."""
    deduplicated_lines = catalog.deduplicate_lines(_checked_lines(spark, folder))
    return catalog.to_catalog_rows(
        deduplicated_lines, Warehouse(spark, folder).vocabulary, "line_id"
    )


FIRST_LINE_PER_MOVIE_SQL = sql.FIRST_LINES


def lines_not_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid lines whose title and year are not in the catalog."""
    valid_lines = catalog.filter_valid_lines(_checked_lines(spark, folder))
    return catalog.exclude_existing_movies(
        valid_lines, Warehouse(spark, folder).catalog
    ).select("line_id", *schemas.MOVIE_KEY)


LINES_NOT_STORED_SQL = f"""
SELECT line_id, title, release_year FROM ({sql.VALID_LINES}) ANTI JOIN movie_catalog USING (title, release_year)"""


def ids_for_new_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new movies with the IDs that the next load would assign."""
    warehouse = Warehouse(spark, folder)
    new_movies = catalog.get_new_movies(
        catalog.validate_lines(warehouse.tagged),
        warehouse.catalog,
        warehouse.vocabulary,
    )
    movies_with_ids, _ = number_rows(
        new_movies,
        catalog.LINE_ORDER,
        "movie_id",
        next_id(warehouse.catalog, "movie_id"),
    )
    return movies_with_ids.select(schemas.MOVIE_CATALOG.names)


IDS_FOR_NEW_MOVIES_SQL = sql.NEW_MOVIES


def created_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Create a scratch copy of the catalog, call ``create`` again on the same path and return its rows."""
    warehouse = Warehouse(spark, folder)
    return Catalog.create(
        spark, _stored_copy(warehouse).table.path, warehouse.vocabulary
    ).read()


CREATED_CATALOG_SQL = "SELECT * FROM movie_catalog"


def catalog_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new tagged movies into a scratch copy of the catalog and return its rows."""
    warehouse = Warehouse(spark, folder)
    scratch_catalog = _stored_copy(warehouse)
    scratch_catalog.load(_tagged_batch(warehouse))
    return scratch_catalog.read()


CATALOG_AFTER_LOAD_SQL = f"SELECT * FROM movie_catalog UNION ALL {sql.NEW_MOVIES}"


def catalog_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh ratings from the dumps in a scratch copy of the catalog and return each row with its outcome."""
    warehouse = Warehouse(spark, folder)
    scratch_catalog = _stored_copy(warehouse)
    outcomes = scratch_catalog.rescore(
        score_movies(warehouse.titles, warehouse.ratings, warehouse.credits)
    )
    return scratch_catalog.read().join(outcomes, "movie_id")


CATALOG_RESCORE_SQL = f"""
WITH sources AS (
    SELECT DISTINCT ON (primary_title, start_year) primary_title AS title, start_year AS release_year, tconst,
           {sql.catalog_rating('weighted_rating')} AS new_rating
    FROM ({RANKED_MOVIES_SQL}) ORDER BY tconst)
SELECT movie_id, title, release_year, coalesce(new_rating, rating) AS rating, tag_mask, rating AS old_rating, tconst,
       CASE WHEN tconst IS NULL THEN 'unranked' WHEN new_rating <> rating THEN 'rescored'
            ELSE 'unchanged' END AS outcome
FROM movie_catalog LEFT JOIN sources USING (title, release_year)"""


def catalog_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the load and return the outcome or rejection reason for each tagged line."""
    return catalog.classify_load_outcomes(
        _checked_lines(spark, folder), Warehouse(spark, folder).catalog
    )


CATALOG_LOAD_OUTCOMES_SQL = f"""
WITH lines AS (
    SELECT *, min(line_id) OVER (PARTITION BY title, release_year, refusal) AS first_id FROM ({sql.CHECKED_LINES}))
SELECT line_id,
       coalesce(refusal, CASE WHEN movie_id IS NOT NULL THEN 'stored'
                              WHEN line_id > first_id THEN 'repeat' ELSE 'insert' END)
           AS outcome,
       CASE WHEN outcome = 'stored' THEN movie_id END AS stored_id,
       CASE WHEN outcome IN ('repeat', 'insert') THEN first_id END AS first_line_id
FROM lines LEFT JOIN movie_catalog USING (title, release_year)"""


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the tagged movies into a scratch copy of the catalog and return each row with its outcome."""
    warehouse = Warehouse(spark, folder)
    scratch_catalog = _stored_copy(warehouse)
    outcomes = scratch_catalog.upsert(_tagged_batch(warehouse))
    return (
        scratch_catalog.read()
        .join(outcomes, "movie_id", "left")
        .fillna({"outcome": "unchanged"})
    )


CATALOG_UPSERT_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (title, release_year) * FROM ({sql.VALID_LINES}) ORDER BY line_id DESC),
merged AS (
    SELECT movie_id, line_id, title, release_year, c.rating AS old_rating, c.tag_mask AS old_mask,
           coalesce(l.rating, c.rating) AS rating, coalesce(nullif(l.tag_mask, 0), c.tag_mask, 0) AS tag_mask
    FROM movie_catalog c FULL JOIN lines l USING (title, release_year))
SELECT coalesce(movie_id, {sql.MAX_STORED_ID} + row_number() OVER (PARTITION BY movie_id ORDER BY line_id))
           AS movie_id,
       title, release_year, rating, tag_mask,
       CASE WHEN old_rating IS NULL THEN 'inserted' WHEN rating <> old_rating OR tag_mask <> old_mask THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged"""


def catalog_fill_untagged(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill tags from logged answers in a scratch copy of the catalog and return the previously untagged movies."""
    warehouse = Warehouse(spark, folder)
    return _stored_copy(warehouse).fill_untagged(warehouse.answers).drop("rating")


CATALOG_FILL_UNTAGGED_SQL = f"""
WITH usable AS (
    SELECT DISTINCT ON (title, release_year) *
    FROM (SELECT *, {sql.mask(sql.items('final_answer'))} AS answer_mask FROM model_answers, {sql.WORD_LISTS})
    WHERE error_kind IS NULL AND answer_mask <> 0 ORDER BY answered_at DESC, answer_id DESC)
SELECT movie_id, title, release_year, coalesce(answer_mask, 0) AS tag_mask, answer_id
FROM movie_catalog LEFT JOIN usable USING (title, release_year) WHERE movie_catalog.tag_mask = 0"""


def catalog_migrate_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode the catalog's bitmasks against the offered tags in alphabetical order and list the dropped tags."""
    warehouse = Warehouse(spark, folder)
    target_vocabulary = Vocabulary(tuple(sorted(warehouse.vocabulary.offered)))
    migrated_catalog, dropped_tags = _stored_copy(warehouse).migrate(
        scratch_path(spark, "migrated"), target_vocabulary
    )
    return (
        migrated_catalog.read()
        .join(dropped_tags, "movie_id", "left")
        .select(
            "movie_id",
            F.col("tag_mask").alias("new_mask"),
            target_vocabulary.bit_string("tag_mask").alias("bit_string"),
            F.coalesce("dropped_tags", F.lit("")).alias("dropped_tags"),
        )
    )


CATALOG_MIGRATE_VOCABULARY_SQL = f"""
WITH tags AS (
    SELECT *, {sql.TAG_BIT} AS old_bit,
           1::BIGINT << (row_number() OVER (PARTITION BY offered ORDER BY tag DESC) - 1) AS new_bit
    FROM tag_vocabulary)
SELECT movie_id, coalesce(sum(new_bit) FILTER (offered AND has_tag), 0)::BIGINT AS new_mask,
       string_agg(has_tag::INT::VARCHAR, '' ORDER BY tag) FILTER (offered) AS bit_string,
       coalesce(string_agg(tag, ',' ORDER BY tag_index) FILTER (has_tag AND NOT offered), '') AS dropped_tags
FROM (SELECT *, tag_mask & old_bit <> 0 AS has_tag FROM movie_catalog, tags) GROUP BY ALL"""


def catalog_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate movies stored under different spellings of the same title."""
    return catalog_reports.find_title_variants(Warehouse(spark, folder).catalog)


def tagging_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return top-rated movies that are untagged or missing from the catalog, with their past tagging attempts."""
    warehouse = Warehouse(spark, folder)
    return catalog_reports.get_tagging_backlog(
        get_top_rated(warehouse.titles, warehouse.ratings),
        warehouse.catalog,
        warehouse.answers,
    )


TAGGING_BACKLOG_SQL = f"""
WITH movies AS (
    SELECT {sql.null_if_missing('primary_title')} AS title, {sql.year('start_year')} AS release_year,
           max(num_votes) AS max_votes
    FROM ({sql.TOP_RATED}) GROUP BY ALL)
SELECT title, release_year, CASE WHEN tag_mask IS NULL THEN 'absent' ELSE 'untagged' END AS reason, max_votes,
       count(answer_id) AS attempts, count(error_kind) AS failures, max(answered_at) AS last_attempt_at
FROM movies LEFT JOIN movie_catalog USING (title, release_year) LEFT JOIN {sql.ANSWERS} USING (title, release_year)
WHERE title IS NOT NULL AND release_year IS NOT NULL AND coalesce(tag_mask, 0) = 0 GROUP BY ALL"""


def vector_collection_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes needed to sync the default vector collection with the catalog."""
    warehouse = Warehouse(spark, folder)
    return catalog_reports.diff_vector_collection(warehouse.catalog, warehouse.points)


VECTOR_COLLECTION_DIFF_SQL = """
WITH points AS (SELECT * FROM movie_vectors WHERE collection_name = 'movies'),
current AS (
    SELECT DISTINCT ON (movie_id) * FROM points JOIN movie_catalog USING (movie_id)
    WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0 ORDER BY point_id DESC)
SELECT 'embed' AS task, movie_id, NULL::BIGINT AS point_id FROM movie_catalog ANTI JOIN current USING (movie_id)
UNION ALL
SELECT 'delete', movie_id, point_id FROM points ANTI JOIN current USING (point_id)
UNION ALL
SELECT 'refresh', movie_id, point_id FROM current
WHERE payload.title IS DISTINCT FROM title OR payload.release_year IS DISTINCT FROM release_year"""


def _checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.validate_lines(Warehouse(spark, folder).tagged)


def _tagged_batch(warehouse: Warehouse) -> TaggedBatch:
    return TaggedBatch(warehouse.tagged, scratch_path(warehouse.spark, "refused"))


def _stored_copy(warehouse: Warehouse) -> Catalog:
    return Catalog.create(
        warehouse.spark,
        scratch_path(warehouse.spark, "catalog"),
        warehouse.vocabulary,
        warehouse.catalog,
    )
