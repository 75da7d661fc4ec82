"""Completeness and data quality reports for the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.text import normalize_title
from reelmark.functions.vectors import DEFAULT_COLLECTION, is_nonzero_vector
from reelmark.operators.joins import lookup
from reelmark.operators.ordering import last_per_key
from reelmark.sources.schemas import MOVIE_KEY
from reelmark.sources.scratch import materialize


def with_catalog_key(titles: DataFrame) -> DataFrame:
    """Rename the title and year columns to the catalog key, dropping rows where either is null."""
    renamed = titles.withColumnsRenamed(
        {"primary_title": "title", "start_year": "release_year"}
    )
    return renamed.dropna(subset=MOVIE_KEY)


def find_title_variants(catalog: DataFrame) -> DataFrame:
    """Find movies from the same year whose titles differ only in case, spacing, accents or punctuation."""
    normalized = materialize(
        catalog.drop("rating").withColumn("plain", normalize_title("title"))
    )
    variant_groups = (
        normalized.filter(F.col("plain") != "")
        .groupBy("plain", "release_year")
        .agg(
            F.min("movie_id").alias("first_id"),
            F.count("*").alias("group_size"),
            F.bit_or("tag_mask").alias("merged_mask"),
        )
        .filter(F.col("group_size") > 1)
    )
    return lookup(normalized, variant_groups, ["plain", "release_year"]).drop(
        "plain", "tag_mask"
    )


def get_tagging_backlog(
    movies: DataFrame, catalog: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the ``movies`` that are untagged or missing from the catalog, with their tagging attempt stats."""
    attempt_stats = (
        log.select(
            "answer_id",
            *MOVIE_KEY,
            "answered_at",
            F.isnotnull("error_kind").alias("failed"),
        )
        .distinct()
        .groupBy(MOVIE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failures"),
            F.max("answered_at").alias("last_attempt_at"),
        )
    )
    reason = F.when(F.isnull("tag_mask"), "absent").when(
        F.col("tag_mask") == 0, "untagged"
    )
    return (
        with_catalog_key(movies)
        .groupBy(MOVIE_KEY)
        .agg(F.max("num_votes").alias("max_votes"))
        .join(catalog, MOVIE_KEY, "left")
        .select(*MOVIE_KEY, reason.alias("reason"), "max_votes")
        .filter(F.isnotnull("reason"))
        .join(attempt_stats, MOVIE_KEY, "left")
        .fillna({"attempts": 0, "failures": 0})
    )


def diff_vector_collection(
    catalog: DataFrame, points: DataFrame, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Return the "embed", "refresh" and "delete" tasks needed to give each movie one up-to-date point.

    A movie's current point is its latest one with a non-zero embedding.
    """
    collection_points = points.filter(F.col("collection_name") == collection)
    valid = collection_points.filter(is_nonzero_vector("embedding")).select(
        "movie_id",
        "point_id",
        F.struct("payload.title", "payload.release_year").alias("shown"),
    )
    movies = catalog.join(
        last_per_key(valid, ["movie_id"], ["point_id"]), "movie_id", "left"
    )
    task = F.when(F.isnull("point_id"), "embed").when(
        F.col("shown") != F.struct(*MOVIE_KEY), "refresh"
    )
    upsert_tasks = movies.select(task.alias("task"), "movie_id", "point_id").filter(
        F.isnotnull("task")
    )
    current = (
        valid.groupBy("movie_id")
        .agg(F.max("point_id").alias("point_id"))
        .join(catalog, "movie_id", "left_semi")
    )
    points_to_delete = collection_points.join(current, "point_id", "left_anti")
    return upsert_tasks.union(
        points_to_delete.select(F.lit("delete"), "movie_id", "point_id")
    )
