"""Select movies above the rating and vote thresholds and score them with a vote-weighted rating."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.columns import collection_literal
from reelmark.functions.ratings import DEFAULT_THRESHOLDS, TopRatedThresholds
from reelmark.functions.scores import score_sort_key
from reelmark.functions.text import (
    UNKNOWN,
    fill_unknown,
    parse_genres,
    parse_year,
    missing_to_null,
)
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.ordering import number_rows, top_n_per_key
from reelmark.sources.scratch import materialize

CREDIT_COLUMNS = ("nconst", "category", "job", "characters")
SWEEP_MIN_RATINGS = (6.0, 6.5, 7.0, 7.5, 8.0)
SWEEP_MIN_VOTES = (1_000, 10_000, 25_000, 100_000)


def parse_titles(titles: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then the five title columns with missing values as nulls and a numeric year."""
    return titles.select(
        *leading_cols,
        *[
            missing_to_null(name).alias(name)
            for name in ("tconst", "title_type", "primary_title")
        ],
        parse_year("start_year").alias("start_year"),
        missing_to_null("genres").alias("genres"),
    )


def with_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each title's rating and vote count, which are null for unrated titles."""
    return titles.join(
        ratings.select("tconst", "average_rating", "num_votes"), "tconst", "left"
    )


def get_top_rated(
    titles: DataFrame,
    ratings: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one typed row per title that passes the thresholds. Both filters are pushed down to the scans."""
    top_rated = with_ratings(titles.filter(thresholds.has_type()), ratings).filter(
        thresholds.are_exceeded()
    )
    return top_rated.select(
        "tconst",
        "title_type",
        missing_to_null("primary_title").alias("primary_title"),
        parse_year("start_year").alias("start_year"),
        missing_to_null("genres").alias("genres"),
        "average_rating",
        "num_votes",
    )


def with_credit_count(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Add ``credit_rows``, the number of credits per movie. Credits are aggregated before the join."""
    counts = credits.groupBy("tconst").agg(F.count("*").alias("credit_rows"))
    return movies.join(counts, "tconst", "left").fillna({"credit_rows": 0})


def with_credits(movies_with_counts: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per movie and credit, or one row with null credit columns where ``credit_rows`` is 0.

    This is a left join written in two parts, so that movies with very many credits can be salted.
    """
    cleaned_credits = credits.select(
        "tconst", *[missing_to_null(name).alias(name) for name in CREDIT_COLUMNS]
    )
    uncredited = movies_with_counts.filter(F.col("credit_rows") == 0)
    hot_title_keys = find_hot_keys(
        movies_with_counts, "tconst", row_count="credit_rows"
    )
    credited = lookup(
        cleaned_credits, movies_with_counts, "tconst", hot_keys=hot_title_keys
    )
    return uncredited.unionByName(credited, allowMissingColumns=True).drop(
        "credit_rows"
    )


def ranked_rows() -> Column:
    """Return a movie's row count in the rank job's output."""
    return F.greatest("credit_rows", F.lit(1))


def mean_per_credit() -> Column:
    """Return the mean rating, weighted by each movie's row count in the rank job's output."""
    return F.try_divide(
        F.sum(F.col("average_rating") * ranked_rows()), F.sum(ranked_rows())
    )


def with_weighted_rating(
    movies: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
    mean_expr: Column | None = None,
) -> DataFrame:
    """Add ``weighted_rating``, using the aggregate ``mean_expr`` as the prior (default: the unweighted mean)."""
    prior = movies.agg(
        F.avg("average_rating") if mean_expr is None else mean_expr
    ).scalar()
    return movies.withColumn("weighted_rating", thresholds.weighted_rating(prior))


def score_movies(
    titles: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
    mean_per_title: bool = False,
) -> DataFrame:
    """Return one row per top-rated movie, with ``credit_rows`` and the same weighted rating as ``rank_movies``."""
    movies = materialize(
        with_credit_count(get_top_rated(titles, ratings, thresholds), credits)
    )
    return with_weighted_rating(
        movies, thresholds, None if mean_per_title else mean_per_credit()
    )


def rank_movies(
    titles: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
    mean_per_title: bool = False,
) -> DataFrame:
    """Build the rank job's output: one row per top-rated movie and credit, with ``weighted_rating`` last.

    The prior is the mean rating over these rows, or over movies if ``mean_per_title`` is set.
    Both are computed from the movies and their credit counts, so the wide join runs only once.
    """
    movie_credits = with_credits(
        score_movies(titles, ratings, credits, thresholds, mean_per_title), credits
    )
    return movie_credits.select(
        *[name for name in movie_credits.columns if name != "weighted_rating"],
        "weighted_rating",
    )


def build_chart(
    titles: DataFrame,
    ratings: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rank all top-rated movies by descending weighted rating, counting each once in the prior mean."""
    movies = materialize(
        get_top_rated(titles, ratings, thresholds).drop("title_type", "genres")
    )
    scored = with_weighted_rating(movies, thresholds)
    ranked, _ = number_rows(scored, _ranking_order(), "chart_rank")
    return ranked.select("chart_rank", *scored.columns)


def get_top_movies_per_genre(
    titles: DataFrame,
    ratings: DataFrame,
    count: int = 10,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the top movies in each genre, using the genre's mean rating as the prior."""
    movies = materialize(get_top_rated(titles, ratings, thresholds))
    movie_genres = movies.withColumn("genre", F.explode(parse_genres("genres")))
    genre_means = movie_genres.groupBy("genre").agg(
        F.avg("average_rating").alias("genre_mean")
    )
    with_means = lookup(
        movie_genres,
        genre_means,
        "genre",
        hot_keys=find_hot_keys(movie_genres, "genre"),
    )
    scored = with_means.withColumn(
        "weighted_rating", thresholds.weighted_rating("genre_mean")
    )
    top_movies = top_n_per_key(scored, ["genre"], _ranking_order(), count, "genre_rank")
    return top_movies.select(
        "genre", "genre_rank", "tconst", "primary_title", "weighted_rating"
    )


def sweep_thresholds(
    titles: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    min_ratings: Sequence[float] = SWEEP_MIN_RATINGS,
    min_votes: Sequence[int] = SWEEP_MIN_VOTES,
) -> DataFrame:
    """Compute the rank job's output size and prior mean for each pair of thresholds in a single pass."""
    grid = [
        {"min_rating": rating, "min_votes": votes}
        for rating, votes in product(min_ratings, min_votes)
    ]
    exploded_grid = F.inline(
        collection_literal(grid, "array<struct<min_rating: double, min_votes: bigint>>")
    )
    candidates = get_top_rated(
        titles, ratings, TopRatedThresholds(min(min_ratings), min(min_votes))
    )
    totals = (
        with_credit_count(candidates, credits)
        .select("average_rating", "num_votes", "credit_rows", exploded_grid)
        .filter(
            (F.col("average_rating") > F.col("min_rating"))
            & (F.col("num_votes") > F.col("min_votes"))
        )
        .groupBy("min_rating", "min_votes")
        .agg(
            F.count("*").alias("movies"),
            F.sum(ranked_rows()).alias("ranked_rows"),
            F.avg("average_rating").alias("mean_per_title"),
            mean_per_credit().alias("mean_per_credit"),
        )
    )
    return (
        titles.sparkSession.range(1, numPartitions=1)
        .select(exploded_grid)
        .join(totals, ["min_rating", "min_votes"], "left")
        .fillna({"movies": 0, "ranked_rows": 0})
        .withColumn("min_rating", F.col("min_rating").cast("decimal(3,1)"))
    )


def roll_up_ratings(
    titles: DataFrame,
    ratings: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate title counts, votes and ratings by type and decade, by type, and overall.

    Subtotals are rolled up from the finest grain, so each title is aggregated only once.
    """
    is_rated = F.col("average_rating").isNotNull() & F.col("num_votes").isNotNull()
    decade = F.when(
        parse_year("start_year").isNotNull(),
        F.concat(F.substring("start_year", 1, 3), F.lit("0s")),
    )
    measures = {
        "titles": F.count("*"),
        "rated": F.count("num_votes"),
        "total_votes": F.sum("num_votes"),
        "rating_sum": F.sum("average_rating"),
        "vote_rating_sum": F.sum(F.col("average_rating") * F.col("num_votes")),
        "above_thresholds": F.count_if(thresholds.are_exceeded()),
    }
    base_aggregates = (
        with_ratings(titles, ratings.filter(is_rated))
        .groupBy(
            fill_unknown("title_type").alias("title_type"),
            F.coalesce(decade, F.lit(UNKNOWN)).alias("decade"),
        )
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )

    def compute_subtotals(grain: str, *keys: str) -> DataFrame:
        totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
        return base_aggregates.groupBy(*keys).agg(F.lit(grain).alias("grain"), *totals)

    rollup = (
        compute_subtotals("type_decade", "title_type", "decade")
        .unionByName(compute_subtotals("type", "title_type"), allowMissingColumns=True)
        .unionByName(compute_subtotals("total"), allowMissingColumns=True)
    )
    return rollup.fillna("all", ["title_type", "decade"]).select(
        "grain",
        "title_type",
        "decade",
        "titles",
        "rated",
        "total_votes",
        F.try_divide("rating_sum", "rated").alias("mean_rating"),
        F.try_divide("vote_rating_sum", "total_votes").alias("vote_weighted_rating"),
        "above_thresholds",
    )


def compare_top_rated(
    titles: DataFrame,
    old_ratings: DataFrame,
    new_ratings: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the movies that entered, left or stayed in the top-rated set, with their old and new scores."""

    def compute_scores(ratings: DataFrame, score_col: str) -> DataFrame:
        top_rated = get_top_rated(titles, ratings, thresholds).select(
            "tconst", "average_rating", "num_votes"
        )
        scored = with_weighted_rating(materialize(top_rated), thresholds)
        return scored.select("tconst", F.col("weighted_rating").alias(score_col))

    movement = (
        F.when(F.col("old_score").isNull(), "entered")
        .when(F.col("new_score").isNull(), "left")
        .otherwise("stayed")
    )
    joined = compute_scores(old_ratings, "old_score").join(
        compute_scores(new_ratings, "new_score"), "tconst", "full"
    )
    return joined.select("tconst", movement.alias("movement"), "old_score", "new_score")


def _ranking_order() -> list[Column]:
    return [
        score_sort_key("weighted_rating").desc(),
        F.desc("num_votes"),
        F.asc("tconst"),
    ]
