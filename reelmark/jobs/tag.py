"""Tagging job: read ranked rows from CSV, add a summary, and write them as JSON Lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.text import format_year, parse_year
from reelmark.jobs.failures import TOLERATE_ALL, FailurePolicy
from reelmark.operators.joins import lookup
from reelmark.operators.ordering import next_id, number_rows
from reelmark.operators.tagging import (
    Tagger,
    get_distinct_movies,
    get_latest_successful_answers,
    summary,
    with_summaries,
)
from reelmark.sources import schemas, storage
from reelmark.sources.delimited import read_delimited
from reelmark.sources.json_lines import read_json_lines, write_json_lines
from reelmark.sources.schemas import MOVIE_KEY
from reelmark.sources.scratch import materialize, scratch_scope
from reelmark.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

MOVIES_PER_COMMIT = 1_000_000


def open_answer_store(spark: SparkSession, path: str) -> StoredTable:
    """Open the log of tagging attempts used to resume an interrupted run."""
    return StoredTable(spark, path, schemas.MODEL_ANSWERS)


def tag_file(
    spark: SparkSession,
    source: str,
    target: str,
    tagger: Tagger,
    store: StoredTable | None = None,
    failures: FailurePolicy = TOLERATE_ALL,
    multiline: bool | None = None,
) -> DataFrame:
    """Overwrite ``target`` with every row of ``source`` plus ``summary`` and ``failed``, and return the result.

    With an answer ``store``, the model is only called for movies without a stored answer. If failures
    exceed the ``failures`` policy, ``target`` is left unchanged. A file is split across tasks unless its
    values contain line breaks, which is detected automatically when ``multiline`` is None.
    """
    storage.require_no_source_overwrite(spark, target, source)
    ranked = read_delimited(
        spark, source, schemas.TAGGED_MOVIES, ["primary_title", "start_year"], multiline
    )
    with scratch_scope(spark):
        parsed = materialize(ranked.withColumn("start_year", parse_year("start_year")))
        tagged = tag_ranked(parsed, tagger, store, failures).withColumn(
            "start_year", format_year("start_year")
        )
        write_json_lines(tagged, target)
    return read_json_lines(spark, target, tagged.schema).withColumn(
        "start_year", parse_year("start_year")
    )


def tag_ranked(
    ranked: DataFrame,
    tagger: Tagger,
    store: StoredTable | None = None,
    failures: FailurePolicy = TOLERATE_ALL,
) -> DataFrame:
    """Add ``summary`` and ``failed`` to ranked rows, making two model calls per movie with no answer in ``store``."""
    movies = get_distinct_movies(ranked)
    if store is not None:
        tagged_movies = resume_tagging(
            materialize(movies), store, tagger, failures=failures
        )
        return with_summaries(ranked, materialize(tagged_movies))
    attempts = tagger.classify_and_repair(movies)
    failures.enforce(attempts)
    return with_summaries(ranked, attempts)


def resume_tagging(
    movies: DataFrame,
    store: StoredTable,
    tagger: Tagger,
    movies_per_commit: int = MOVIES_PER_COMMIT,
    failures: FailurePolicy = TOLERATE_ALL,
) -> DataFrame:
    """Tag the distinct ``movies`` that have no successful answer in the store, and return all input movies.

    Attempts are committed in batches, so an interruption loses at most one batch of calls, and a rerun
    skips movies that succeeded. ``origin`` is "stored", "called" or "failed".
    """
    previous_attempts = store.read()
    first_id = next_id(previous_attempts, "answer_id")
    untagged_movies = lookup(
        movies, get_latest_successful_answers(previous_attempts), MOVIE_KEY, "left_anti"
    )
    pending, pending_count = number_rows(
        untagged_movies, MOVIE_KEY, "answer_id", first_id
    )
    movie_count, failed_count = movies.count(), 0
    for offset in range(0, pending_count, movies_per_commit):
        batch = pending.filter(
            (F.col("answer_id") - first_id).between(
                offset, offset + movies_per_commit - 1
            )
        )
        audit_columns = {
            "model_name": F.lit(tagger.model.name),
            "answered_at": F.current_timestamp(),
        }
        attempts = tagger.classify_and_repair(batch)
        store.append(attempts.withColumns(audit_columns))
        log.info(
            "Saved attempts for %d of %d movies",
            min(offset + movies_per_commit, pending_count),
            pending_count,
        )
        failed_count = failures.enforce(attempts, movie_count, failed_count)

    origin = (
        F.when(F.isnull("answer_id"), "failed")
        .when(F.col("answer_id") < first_id, "stored")
        .otherwise("called")
    )
    tagged_movies = lookup(
        movies, get_latest_successful_answers(store.read()), MOVIE_KEY, "left"
    )
    return tagged_movies.select(
        *movies.columns, summary(), origin.alias("origin"), "final_answer"
    )
