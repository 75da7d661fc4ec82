"""Catalog tag statistics: frequencies, co-occurrence and genre profiles."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.columns import collection_literal
from reelmark.functions.ratings import DEFAULT_THRESHOLDS
from reelmark.functions.tags import Vocabulary, extract_set_bits, tag_count
from reelmark.functions.text import parse_genres, parse_year
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.ordering import number_rows_per_key
from reelmark.operators.partitions import spread
from reelmark.sources.schemas import MOVIE_KEY
from reelmark.sources.scratch import materialize, materialize_with_metrics, release


def count_tag_frequencies(
    catalog: DataFrame, vocabulary: Vocabulary
) -> tuple[int, list[int]]:
    """Return the number of tagged movies and the movie count per tag, in vocabulary order."""
    tagged_count, frequencies = (
        _filter_tagged(catalog)
        .agg(F.count("*"), vocabulary.count_each("tag_mask").alias("each"))
        .first()
    )
    return tagged_count, frequencies


def tag_index(catalog: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build an inverted index from each tag to its movies, ranked by descending rating."""
    entries = catalog.select(
        F.explode(vocabulary.decode("tag_mask")).alias("tag"),
        "movie_id",
        "title",
        "rating",
    )
    ranked = number_rows_per_key(
        entries, ["tag"], [F.desc("rating"), "movie_id"], "tag_rank"
    )
    return ranked.select("tag", "tag_rank", "movie_id", "title", "rating")


def compute_cooccurrence(catalog: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute co-occurrence metrics for each tag pair. Each task shuffles at most one partial count per pair."""
    tagged_count, frequencies = count_tag_frequencies(catalog, vocabulary)
    frequency_array = collection_literal(frequencies, "array<bigint>")
    movies_a = F.col("movies_a")
    movies_b = F.col("movies_b")
    movies_both = F.col("movies_both")
    return (
        _filter_tagged(catalog)
        .select(vocabulary.indexes("tag_mask").alias("indexes"))
        .select("indexes", F.posexplode_outer("indexes").alias("position", "a"))
        .select(
            "a",
            F.explode(
                F.slice("indexes", F.col("position") + 2, vocabulary.width)
            ).alias("b"),
        )
        .groupBy("a", "b")
        .count()
        .select(
            vocabulary.tag_at("a").alias("tag_a"),
            vocabulary.tag_at("b").alias("tag_b"),
            F.get(frequency_array, F.col("a")).alias("movies_a"),
            F.get(frequency_array, F.col("b")).alias("movies_b"),
            F.col("count").alias("movies_both"),
        )
        .withColumn("jaccard", movies_both / (movies_a + movies_b - movies_both))
        .withColumn(
            "lift",
            movies_both * float(tagged_count) / (movies_a.cast("double") * movies_b),
        )
    )


def count_requests_and_movies_per_tag(
    catalog: DataFrame, requests: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count ``requests`` and ``movies`` for every vocabulary tag and every out-of-vocabulary query tag."""
    request_counts = (
        requests.filter(F.isnotnull("query_tags"))
        .select(
            "request_id", F.array_distinct(F.array_compact("query_tags")).alias("words")
        )
        .distinct()
        .select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("requests"))
    )
    counts_by_tag = F.map_from_arrays(
        vocabulary.as_array(), vocabulary.count_each("tag_mask")
    )
    movie_counts = catalog.agg(counts_by_tag.alias("per_tag")).select(
        F.explode("per_tag").alias("word", "movies")
    )
    joined = request_counts.join(movie_counts, "word", "full")
    return joined.select(
        "word", F.isnotnull("movies").alias("is_tag"), "requests", "movies"
    ).fillna(0)


def build_genre_profile(
    catalog: DataFrame, titles: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the movie count, share of the genre and mean rating for each genre and tag."""
    genres = titles.filter(DEFAULT_THRESHOLDS.has_type()).select(
        F.col("primary_title").alias("title"),
        parse_year("start_year").alias("release_year"),
        F.explode(parse_genres("genres")).alias("genre"),
    )
    genre_movies = lookup(genres.distinct(), _filter_tagged(catalog), MOVIE_KEY)
    # A null tag represents the genre total, so that both counts come from one aggregation.
    tags = F.array_append(vocabulary.decode("tag_mask"), F.lit(None).cast("string"))
    counts = (
        genre_movies.select("genre", "rating", F.explode(tags).alias("tag"))
        .groupBy("genre", "tag")
        .agg(
            F.count("*").alias("movies"),
            F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        )
    )
    share = F.col("movies") / F.max("movies").over(Window.partitionBy("genre"))
    return counts.select(
        "genre", "tag", "movies", share.alias("share"), "mean_rating"
    ).filter(F.isnotnull("tag"))


def find_frequent_itemsets(
    catalog: DataFrame,
    vocabulary: Vocabulary,
    min_support: Fraction = Fraction(1, 100),
    min_movies: int = 3,
) -> DataFrame:
    """Find all sets of two or more tags that meet ``min_support`` and ``min_movies`` among the tagged movies.

    Itemsets grow one tag at a time, and only frequent ones are extended (the Apriori principle). An
    itemset is a bitmask and is only extended by lower bits, so each is generated exactly once per movie.
    """
    mask_counts = spread(
        _filter_tagged(catalog).groupBy("tag_mask").agg(F.count("*").alias("movies")),
        "tag_mask",
        "movies",
    )
    masks, mask_metrics = materialize_with_metrics(
        mask_counts.select("movies", extract_set_bits("tag_mask").alias("lower_bits")),
        tagged=F.sum("movies"),
    )
    tagged_count = mask_metrics["tagged"] or 1
    min_count = max(min_movies, math.ceil(tagged_count * min_support))

    occurrences = _extend_itemsets(masks.withColumn("tag_set", F.lit(0).cast("long")))
    levels, materialized = [], masks
    while True:
        occurrences = _extend_itemsets(occurrences)
        itemset_counts = occurrences.groupBy("tag_set").agg(
            F.sum("movies").alias("movies")
        )
        frequent, level_metrics = materialize_with_metrics(
            itemset_counts.filter(F.col("movies") >= min_count), sets=F.count("*")
        )
        levels.append(frequent)
        # A frequent set of n + 1 tags has n + 1 frequent subsets of n tags.
        if level_metrics["sets"] < len(levels) + 2:
            break
        hot_keys = find_hot_keys(frequent, "tag_set", row_count="movies")
        extendable = occurrences.filter(F.size("lower_bits") > 0)
        occurrences = materialize(
            lookup(extendable, frequent, "tag_set", "left_semi", hot_keys)
        )
        release(materialized)
        materialized = occurrences
    release(materialized)
    return reduce(DataFrame.union, levels).select(
        F.array_join(vocabulary.decode("tag_set"), ",").alias("tag_set"),
        tag_count("tag_set").alias("set_size"),
        "movies",
        (F.col("movies") / tagged_count).alias("support"),
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each ``tag_set`` by each of its ``lower_bits``, keeping only the bits below the added one."""
    return occurrences.select(
        "*", F.posexplode("lower_bits").alias("position", "bit")
    ).select(
        "movies",
        F.slice("lower_bits", F.col("position") + 2, F.size("lower_bits")).alias(
            "lower_bits"
        ),
        F.col("tag_set").bitwiseOR(F.col("bit")).alias("tag_set"),
    )


def _filter_tagged(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("tag_mask") != 0)
