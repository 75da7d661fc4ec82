"""Ranking job: read the ingested CSV datasets and write a CSV of top-rated movies with their credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmark.functions.ratings import DEFAULT_THRESHOLDS, TopRatedThresholds
from reelmark.functions.text import format_year
from reelmark.operators.joins import lookup
from reelmark.operators.ranking import rank_movies
from reelmark.sources import schemas, storage
from reelmark.sources.delimited import read_csv_export, read_delimited, write_csv
from reelmark.sources.literals import create_small_dataframe
from reelmark.sources.scratch import materialize, scratch_scope


def rank_datasets(
    spark: SparkSession,
    titles_path: str,
    ratings_path: str,
    crew_path: str | None,
    target: str,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
    mean_per_title: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Overwrite ``target`` with the ranked rows and return them. Without ``crew_path``, each movie has one row."""
    storage.require_no_source_overwrite(
        spark, target, *filter(None, (titles_path, ratings_path, crew_path))
    )
    with scratch_scope(spark):
        top_ratings = read_delimited(spark, ratings_path, schemas.TITLE_RATINGS).filter(
            thresholds.are_exceeded()
        )
        credits = (
            read_delimited(spark, crew_path, schemas.CREW)
            if crew_path
            else create_small_dataframe(spark, [], schemas.CREW)
        )
        # Credits are by far the largest input, so parse them once and keep only titles that pass the thresholds.
        credits = materialize(lookup(credits, top_ratings, "tconst", "left_semi"))
        titles = read_delimited(spark, titles_path, schemas.BASIC_TITLES)
        ranked = rank_movies(titles, top_ratings, credits, thresholds, mean_per_title)
        write_csv(
            ranked.withColumn("start_year", format_year("start_year")),
            target,
            single_file,
        )
    return read_csv_export(spark, target, schemas.RANKED_MOVIES, multiline=False)
