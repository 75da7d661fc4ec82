"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.columns import collection_literal
from reelmark.functions.tags import Vocabulary
from reelmark.functions.text import fill_unknown, parse_genres
from reelmark.operators.joins import find_hot_keys, lookup

PERCENTILES = (50, 75, 90, 95, 99)


def estimate_vote_quantiles(
    titles: DataFrame,
    ratings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate vote-count percentiles per title type, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = collection_literal(
        [pct / 100 for pct in percentiles], "array<double>"
    )
    return (
        titles.join(ratings.filter(F.isnotnull("num_votes")), "tconst")
        .groupBy(fill_unknown("title_type").alias("title_type"))
        .agg(
            F.count("*").alias("titles"),
            F.percentile_approx("num_votes", probabilities, accuracy).alias(
                "quantiles"
            ),
        )
        .select(
            "title_type",
            "titles",
            F.posexplode("quantiles").alias("position", "num_votes"),
        )
        .withColumn(
            "pct",
            F.get(
                collection_literal(list(percentiles), "array<int>"), F.col("position")
            ),
        )
        .select("title_type", "pct", "titles", "num_votes")
    )


def estimate_people_per_genre(
    titles: DataFrame, credits: DataFrame, standard_error: float = 0.0125
) -> DataFrame:
    """Count credits per genre and category, and estimate the distinct people with HyperLogLog."""
    genres = titles.select("tconst", parse_genres("genres").alias("genres"))
    roles = credits.select("tconst", "nconst", "category")
    return (
        lookup(roles, genres, "tconst", hot_keys=find_hot_keys(roles, "tconst"))
        .select(
            F.explode_outer("genres").alias("genre"),
            fill_unknown("category").alias("category"),
            "nconst",
        )
        .filter(F.isnotnull("genre"))
        .groupBy("genre", "category")
        .agg(
            F.count("*").alias("credit_rows"),
            F.approx_count_distinct("nconst", standard_error).alias("people"),
        )
    )


def estimate_popular_searches(
    requests: DataFrame,
    vocabulary: Vocabulary,
    min_support: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return tag combinations that make up at least ``min_support`` of tag searches, with estimated counts.

    The count error is at most ``tolerance`` times the number of searches, and no combination rarer than
    ``min_support - tolerance`` is returned. A frequent-items sketch with m counters has an error below 4/m,
    so it is sized for half the tolerance and filtered at ``min_support - tolerance / 2``.
    """
    num_counters = math.ceil(8 / tolerance)
    max_results = math.ceil(1 / (min_support - tolerance))
    heavy_hitters = F.call_function(
        "approx_top_k", F.col("query_mask"), F.lit(max_results), F.lit(num_counters)
    )
    return (
        requests.select(
            "request_id", vocabulary.encode("query_tags").alias("query_mask")
        )
        .filter(F.col("query_mask") != 0)
        .distinct()
        .agg(F.count("*").alias("searches"), heavy_hitters.alias("heaviest"))
        .select("searches", F.inline("heaviest").alias("query_mask", "requests"))
        .filter(F.col("requests") >= F.col("searches") * (min_support - tolerance / 2))
        .drop("searches")
    )
