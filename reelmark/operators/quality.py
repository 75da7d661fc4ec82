"""Data quality checks to run on the dumps and datasets before ranking or loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelmark.functions.columns import collection_literal
from reelmark.functions.ratings import DEFAULT_THRESHOLDS, TopRatedThresholds
from reelmark.functions.text import parse_year, missing_to_null
from reelmark.operators.joins import lookup
from reelmark.operators.ranking import with_ratings


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, missing and distinct non-missing counts, plus total length for string columns."""
    is_string = [isinstance(field.dataType, StringType) for field in df.schema]
    values = F.array(
        *[missing_to_null(F.col(name).cast("string")) for name in df.columns]
    )
    column_stats = (
        df.select(F.posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias(
                "missing_count"
            ),
            F.count("value").alias("distinct_count"),
            F.sum(F.length("value") * F.col("count")).alias("total_chars"),
        )
    )
    column_names = F.posexplode(collection_literal(df.columns, "array<string>")).alias(
        "position", "column_name"
    )
    total_chars = F.when(
        F.get(collection_literal(is_string, "array<boolean>"), F.col("position")),
        F.col("total_chars"),
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(column_names)
        .join(column_stats, "position", "left")
        .fillna(0)
        .withColumn("total_chars", total_chars)
        .drop("position")
    )


def audit_dumps(titles: DataFrame, ratings: DataFrame, credits: DataFrame) -> DataFrame:
    """Count orphaned rows, duplicates, and missing or malformed values across the three dumps.

    Each dump is mapped to per-title counters, which are unioned and summed in a single aggregation.
    """
    is_year_missing = missing_to_null("start_year").isNull()
    credit_counts = credits.groupBy("tconst", "ordering").count()
    counters = [
        _select_counters(
            titles,
            titles=F.lit(1),
            no_title=missing_to_null("primary_title").isNull(),
            no_year=is_year_missing,
            junk_year=~is_year_missing & parse_year("start_year").isNull(),
        ),
        _select_counters(
            ratings,
            ratings=F.lit(1),
            incomplete=F.isnull("average_rating") | F.isnull("num_votes"),
        ),
        _select_counters(
            credit_counts, credits=F.col("count"), repeats=F.col("count") - 1
        ),
    ]
    all_counters = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counters
    )
    title_counts = all_counters.groupBy("tconst").agg(
        *[F.sum(name).alias(name) for name in all_counters.columns[1:]]
    )

    def count_unmatched(table: str, other_table: str) -> Column:
        return F.when(F.isnull(other_table), F.col(table))

    checks = [
        ("title_missing", "titles", "no_title"),
        ("year_missing", "titles", "no_year"),
        ("year_malformed", "titles", "junk_year"),
        ("title_unrated", "titles", count_unmatched("titles", "ratings")),
        ("title_uncredited", "titles", count_unmatched("titles", "credits")),
        ("rating_orphan", "ratings", count_unmatched("ratings", "titles")),
        ("rating_incomplete", "ratings", "incomplete"),
        ("credit_orphan", "credits", count_unmatched("credits", "titles")),
        ("credit_repeat", "credits", "repeats"),
    ]
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.sum(checked).alias("checked_rows"),
            F.sum(failed).alias("failed_rows"),
        )
        for name, checked, failed in checks
    ]
    return (
        title_counts.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .fillna(0)
    )


def find_title_year_collisions(
    titles: DataFrame,
    ratings: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return movies with a duplicate title and year. The catalog can hold only one movie from each group."""
    movies = (
        with_ratings(
            titles.filter(thresholds.has_type()),
            ratings.filter(thresholds.are_exceeded()),
        )
        .select(
            "tconst",
            missing_to_null("primary_title").alias("title"),
            parse_year("start_year").alias("release_year"),
            F.isnotnull("num_votes").alias("is_top_rated"),
        )
        .dropna(subset=["title", "release_year"])
    )
    duplicate_groups = (
        movies.groupBy("title", "release_year")
        .agg(
            F.count("*").alias("group_size"),
            F.count_if("is_top_rated").alias("top_rated_in_group"),
        )
        .filter(F.col("group_size") > 1)
    )
    return lookup(movies, duplicate_groups, ["title", "release_year"]).select(
        "tconst",
        "title",
        "release_year",
        "group_size",
        "is_top_rated",
        "top_rated_in_group",
    )


def _select_counters(df: DataFrame, **counters: Column) -> DataFrame:
    return df.select(
        "tconst", *[value.cast("long").alias(name) for name, value in counters.items()]
    )
