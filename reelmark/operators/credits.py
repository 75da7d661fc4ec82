"""Reports on movie cast and crew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.ratings import DEFAULT_THRESHOLDS, TopRatedThresholds
from reelmark.functions.text import missing_to_null
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.ordering import top_n_per_key
from reelmark.operators.ranking import with_ratings
from reelmark.sources.scratch import materialize

DIRECTOR = "director"
PERFORMER_CATEGORIES = ("actor", "actress")


def summarize_movie_credits(
    movies: DataFrame, credits: DataFrame, cast_size: int = 3
) -> DataFrame:
    """Return one row per movie with its credit counts, directors and top-billed performers.

    Credits are first aggregated per movie and person, and only the people listed in the output are
    collected per movie, so a very large cast does not cause a skewed task.
    """
    movies = materialize(movies.select("tconst"))
    credit_rows = credits.select("tconst", "nconst", "category", "ordering")
    people = materialize(
        lookup(
            credit_rows, movies, "tconst", "left_semi", find_hot_keys(credits, "tconst")
        )
        .groupBy("tconst", "nconst")
        .agg(
            F.count("*").alias("credit_rows"),
            F.bool_or(F.col("category") == DIRECTOR).alias("directs"),
            F.min(
                F.when(F.col("category").isin(*PERFORMER_CATEGORIES), F.col("ordering"))
            ).alias("billing"),
        )
    )
    totals = people.groupBy("tconst").agg(
        F.sum("credit_rows").alias("credit_rows"), F.count("*").alias("people")
    )
    directors = (
        people.filter("directs")
        .groupBy("tconst")
        .agg(
            F.array_join(F.sort_array(F.collect_list("nconst")), ",").alias("directors")
        )
    )
    leads = top_n_per_key(
        people.filter(F.isnotnull("billing")),
        ["tconst"],
        ["billing", "nconst"],
        cast_size,
        "place",
    )
    cast = leads.groupBy("tconst").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "nconst")))["nconst"], ","
        ).alias("lead_cast")
    )
    summaries = (
        movies.join(totals, "tconst", "left")
        .join(directors, "tconst", "left")
        .join(cast, "tconst", "left")
    )
    return summaries.fillna(
        {"credit_rows": 0, "people": 0, "directors": "", "lead_cast": ""}
    )


def build_leaderboard(
    movies: DataFrame, credits: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top ``count`` people per credit category, ranked by how many ``movies`` they are credited on."""
    roles = (
        credits.filter(missing_to_null("category").isNotNull())
        .select("category", "nconst", "tconst")
        .distinct()
    )
    movie_ratings = materialize(movies.select("tconst", "average_rating", "num_votes"))
    people = (
        lookup(roles, movie_ratings, "tconst", "left", find_hot_keys(credits, "tconst"))
        .groupBy("category", "nconst")
        .agg(
            F.count("num_votes").alias("top_movies"),
            F.count("*").alias("all_titles"),
            F.sum("num_votes").alias("total_votes"),
            F.avg("average_rating").alias("mean_rating"),
        )
        .filter(F.col("top_movies") > 0)
    )
    order = [F.desc("top_movies"), F.desc("total_votes"), "nconst"]
    return top_n_per_key(people, ["category"], order, count, "person_rank").select(
        "category",
        "person_rank",
        "nconst",
        "top_movies",
        "all_titles",
        "total_votes",
        "mean_rating",
    )


def find_repeat_collaborations(
    titles: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find director-performer pairs who share at least two movies, with rating stats for those movies.

    A full self-join is quadratic for movies with many credits, and most pairs occur only once.
    Each person's largest movie by pair count (``held_back``) is therefore excluded from the join.
    Two people who share several movies still match on the smallest one. The only shared movie the
    join can miss is the smaller of their two excluded movies, which is checked with one lookup per pair.
    """
    movies = with_ratings(
        titles.filter(thresholds.has_type()).select("tconst"), ratings
    ).select("tconst", "average_rating", thresholds.are_exceeded().alias("is_top"))
    roles = _get_recurring_people_roles(materialize(movies), credits)

    def select_roles(role: str, is_director: bool, *extra_columns: str) -> DataFrame:
        included = roles.filter(
            (F.col("directs") == is_director)
            & (F.col("tconst") != F.col("held_back.tconst"))
        )
        return included.select(
            "tconst",
            F.col("nconst").alias(role),
            F.col("held_back").alias(f"{role}_held"),
            *extra_columns,
        )

    use_director_movie = F.col("director_held") <= F.col("performer_held")
    hot_movies = find_hot_keys(
        _count_pairs_per_movie(roles), "tconst", row_count="pairs"
    )
    pairs = (
        lookup(
            select_roles("performer", False),
            select_roles("director", True, "average_rating", "is_top"),
            "tconst",
            hot_keys=hot_movies,
        )
        .filter(F.col("director") != F.col("performer"))
        .groupBy(
            "director",
            "performer",
            # Join key for the other person's role on the smaller excluded movie.
            F.least("director_held", "performer_held")["tconst"].alias("tconst"),
            F.when(use_director_movie, F.col("performer"))
            .otherwise(F.col("director"))
            .alias("nconst"),
            (~use_director_movie).alias("directs"),
        )
        .agg(
            F.count("*").alias("movies"),
            F.count_if("is_top").alias("top_movies"),
            F.count("average_rating").alias("rated"),
            F.sum("average_rating").alias("rating_sum"),
        )
    )
    pairs_with_excluded_movie = lookup(
        pairs, roles, ["tconst", "nconst", "directs"], "left"
    )
    return pairs_with_excluded_movie.select(
        "director",
        "performer",
        (F.col("movies") + F.isnotnull("held_back").cast("int")).alias("movies"),
        (F.col("top_movies") + F.zeroifnull(F.col("is_top").cast("int"))).alias(
            "top_movies"
        ),
        F.try_divide(
            F.zeroifnull("rating_sum") + F.zeroifnull("average_rating"),
            F.col("rated") + F.isnotnull("average_rating").cast("int"),
        ).alias("mean_rating"),
    ).filter(F.col("movies") >= 2)


def _get_recurring_people_roles(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the roles of directors and performers with two or more movies, plus their movie with the most pairs."""
    cast_and_directors = credits.filter(
        F.col("category").isin(DIRECTOR, *PERFORMER_CATEGORIES)
    ).select("tconst", "nconst", (F.col("category") == DIRECTOR).alias("directs"))
    hot_movies = find_hot_keys(credits, "tconst")
    hot_people = find_hot_keys(cast_and_directors, "nconst", "directs")
    roles = materialize(
        lookup(cast_and_directors, movies, "tconst", hot_keys=hot_movies).distinct()
    )
    recurring_people = (
        lookup(
            roles,
            _count_pairs_per_movie(roles).filter(F.col("pairs") > 0),
            "tconst",
            hot_keys=hot_movies,
        )
        .groupBy("nconst", "directs")
        .agg(
            F.count("*").alias("movies"),
            F.max(F.struct("pairs", "tconst")).alias("held_back"),
        )
        .filter(F.col("movies") >= 2)
        .drop("movies")
    )
    return materialize(
        lookup(roles, recurring_people, ["nconst", "directs"], hot_keys=hot_people)
    )


def _count_pairs_per_movie(roles: DataFrame) -> DataFrame:
    """Count the director-performer ``pairs`` for each movie."""
    pair_count = F.count_if("directs").cast("double") * F.count_if(~F.col("directs"))
    return roles.groupBy("tconst").agg(pair_count.alias("pairs"))
