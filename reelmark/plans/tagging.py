"""The tagging pipeline and its steps, run with offline models. The jobs accept other models via the same interface."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.text import is_blank, parse_year
from reelmark.jobs.failures import FailurePolicy, read_failure_log
from reelmark.jobs.tag import open_answer_store, resume_tagging
from reelmark.models.base import PromptTemplates
from reelmark.models.offline import dry_run_tagger, keyword_tagger, unreliable_tagger
from reelmark.operators import tagging
from reelmark.operators.tagging import Tagger
from reelmark.plans import sql
from reelmark.sources.schemas import MOVIE_KEY
from reelmark.sources.scratch import scratch_path
from reelmark.sources.warehouse import Warehouse

BATCH_TEMPLATES = PromptTemplates(
    classify='Tag "{title}" ({year}) with 5 to 10 of: {tags}', repair="Repair: {input}"
)

_MOVIES = f"(SELECT DISTINCT primary_title AS title, {sql.year('start_year')} AS release_year FROM tagged_movies)"


def first_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's first answer for each distinct movie, or null if the call fails."""
    tables = Warehouse(spark, folder)
    return (
        _build_dry_run_tagger(tables)
        .classify(_get_distinct_movies(tables))
        .select(*MOVIE_KEY, "first_answer")
    )


FIRST_ANSWERS_SQL = f"""
SELECT title, release_year, array_to_string({sql.dry_run_tags('title', 'release_year')}, ', ') AS first_answer
FROM {_MOVIES}, {sql.WORD_LISTS}"""


def replayed_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the repair call for every logged first answer."""
    tables = Warehouse(spark, folder)
    logged_answers = (
        tables.answers.filter(F.isnotnull("first_answer"))
        .select("answer_id", "first_answer")
        .distinct()
    )
    return (
        _build_dry_run_tagger(tables)
        .repair(logged_answers)
        .select("answer_id", "final_answer")
    )


REPLAYED_REPAIRS_SQL = f"""
SELECT answer_id, array_to_string(list_reverse(string_split(first_answer, ', ')), ', ') AS final_answer
FROM {sql.ANSWERS} WHERE first_answer IS NOT NULL"""


def movie_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct movie's summary after classify and repair, or a placeholder and the error on failure."""
    tables = Warehouse(spark, folder)
    return (
        _build_dry_run_tagger(tables)
        .classify_and_repair(_get_distinct_movies(tables))
        .select(*MOVIE_KEY, tagging.summary(), "error_kind")
    )


MOVIE_SUMMARIES_SQL = f"""
SELECT title, release_year, {sql.dry_run_summary('title', 'release_year')} AS summary,
       CASE WHEN {sql.dry_run_tags('title', 'release_year')} IS NULL THEN 'ConnectionError' END AS error_kind
FROM {_MOVIES}, {sql.WORD_LISTS}"""


def retag_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Regenerate the summary for every tagged line, using parallel model calls deduplicated by movie."""
    tables = Warehouse(spark, folder)
    return tagging.tag_rows(_select_tagged_lines(tables), _build_dry_run_tagger(tables))


RETAGGED_LINES_SQL = f"""
SELECT line_id, tconst, primary_title, start_year, {sql.dry_run_summary('primary_title', 'start_year')} AS summary,
       {sql.dry_run_tags('primary_title', 'start_year')} IS NULL AS failed
FROM (SELECT line_id, tconst, primary_title, {sql.year('start_year')} AS start_year FROM tagged_movies),
     {sql.WORD_LISTS}"""


def resume_movie_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Resume tagging from a copy of the answer log, calling the model only for movies without a reusable answer."""
    tables = Warehouse(spark, folder)
    store = open_answer_store(spark, scratch_path(spark, "answers")).create(
        tables.answers
    )
    return resume_tagging(
        _get_distinct_movies(tables), store, _build_dry_run_tagger(tables)
    ).select(*MOVIE_KEY, "summary", "origin")


TAG_MOVIES_RESUME_SQL = f"""
WITH reusable AS (
    SELECT DISTINCT ON (title, release_year) * FROM model_answers
    WHERE error_kind IS NULL AND final_answer IS NOT NULL ORDER BY answered_at DESC, answer_id DESC)
SELECT m.title, m.release_year, coalesce(final_answer, summary) AS summary,
       CASE WHEN answer_id IS NOT NULL THEN 'stored' WHEN m.error_kind IS NULL THEN 'called' ELSE 'failed' END AS origin
FROM ({MOVIE_SUMMARIES_SQL}) m
LEFT JOIN reusable r ON m.title IS NOT DISTINCT FROM r.title AND m.release_year IS NOT DISTINCT FROM r.release_year"""


def tagging_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every movie with an unreliable model and return the log of failed calls and their error messages."""
    tables = Warehouse(spark, folder)
    tagger = Tagger(unreliable_tagger(tables.vocabulary), tables.vocabulary)
    policy = FailurePolicy(log_folder=scratch_path(spark, "failures"))
    policy.enforce(tagger.classify_and_repair(_get_distinct_movies(tables)))
    return read_failure_log(spark, policy.log_folder)


TAGGING_FAILURE_REPORT_SQL = f"""
WITH movies AS (
    SELECT primary_title AS title, {sql.year('start_year')} AS release_year, count(*) AS line_count
    FROM tagged_movies GROUP BY ALL),
attempts AS (
    SELECT *, coalesce(length(title), 0) + coalesce(release_year, 0) AS n,
           CASE WHEN n % 29 = 0 THEN if(n % 2 = 0, '401 key refused', '429 rate limit')
                WHEN n % 25 = 0 THEN '500 cannot repair ' || all_tags[n % 50 + 1] END AS message
    FROM movies, {sql.WORD_LISTS})
SELECT title, release_year, if(n % 29 = 0, 1, 2) AS failed_call, message, line_count,
       count(*) OVER (PARTITION BY message) / (SELECT count(*) FROM movies) AS message_share
FROM attempts WHERE message IS NOT NULL"""


def tagging_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of model calls and total call time for a resumed tagging run."""
    tables = Warehouse(spark, folder)
    return tagging.estimate_tagging_cost(_select_tagged_lines(tables), tables.answers)


TAGGING_COST_FORECAST_SQL = f"""
SELECT (SELECT count(*) FROM tagged_movies) AS ranked_rows, count(*) AS movies,
       count(*) FILTER (origin <> 'stored') AS open_movies, 2 * open_movies AS calls,
       open_movies * (SELECT avg(latency_ms) FROM {sql.ANSWERS}) / 3600000 AS call_hours
FROM ({TAG_MOVIES_RESUME_SQL})"""


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Render the tagging and repair prompts of every logged attempt for batch replay."""
    tables = Warehouse(spark, folder)
    return tagging.render_prompts(tables.answers, tables.vocabulary, BATCH_TEMPLATES)


RENDER_PROMPTS_SQL = f"""
SELECT answer_id,
       'Tag "' || coalesce(title, 'unknown') || '" (' || coalesce(release_year::VARCHAR, 'unknown')
           || ') with 5 to 10 of: '
           || (SELECT string_agg(tag, ', ' ORDER BY tag_index) FROM tag_vocabulary WHERE offered) AS classify_prompt,
       'Repair: ' || first_answer AS repair_prompt
FROM {sql.ANSWERS}"""


def text_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests with non-blank text, since only these need a model call."""
    requests = Warehouse(spark, folder).requests
    return (
        requests.filter(~is_blank("query_text"))
        .select("request_id", "query_text")
        .distinct()
    )


TEXT_REQUESTS_SQL = f"SELECT request_id, query_text FROM {sql.REQUESTS} WHERE {sql.strip('query_text')} <> ''"


def query_to_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Map each free-text request to vocabulary tags, flagging requests that are blank or yield too few tags."""
    tables = Warehouse(spark, folder)
    tagger = Tagger(
        keyword_tagger(tables.vocabulary, tables.synonyms), tables.vocabulary
    )
    return tagging.tag_text_requests(tables.requests, tagger).select(
        "request_id",
        "status",
        F.array_join("tags", ",").alias("tags"),
        F.size("tags").alias("tag_count"),
    )


WISHED_TAGS_SQL = f"""
SELECT request_id, query_text, {sql.distinct_in_order('named')}[1:10] AS wished, all_tags
FROM (SELECT *, {sql.known_tags(sql.replace_synonyms(sql.words('query_text')))} AS named
      FROM {sql.REQUESTS}, {sql.WORD_LISTS} WHERE query_text IS NOT NULL)"""
QUERY_TO_TAGS_SQL = f"""
SELECT request_id,
       CASE WHEN {sql.strip('query_text')} = '' THEN 'blank' WHEN len(wished) < 5 THEN 'too_few'
            ELSE 'ok' END AS status,
       {sql.join_with_commas('wished')} AS tags, len(wished)::INT AS tag_count
FROM ({WISHED_TAGS_SQL})"""


def _build_dry_run_tagger(tables: Warehouse) -> Tagger:
    return Tagger(dry_run_tagger(tables.vocabulary), tables.vocabulary)


def _select_tagged_lines(tables: Warehouse) -> DataFrame:
    return tables.tagged.select(
        "line_id",
        "tconst",
        "primary_title",
        parse_year("start_year").alias("start_year"),
    )


def _get_distinct_movies(tables: Warehouse) -> DataFrame:
    return tagging.get_distinct_movies(_select_tagged_lines(tables))
