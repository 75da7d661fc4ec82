"""Find the movies that share the most tags with a query, breaking ties by higher rating, then lower id."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.tags import (
    Vocabulary,
    replace_synonyms,
    shared_tag_count,
    tag_count,
)
from reelmark.functions.text import strip
from reelmark.operators.hits import DEFAULT_HITS, exclude_self_matches
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.ordering import number_rows
from reelmark.operators.tag_overlap import (
    SEARCH_KEY,
    SubsetIndexCache,
    find_top_matches,
    count_matches,
)
from reelmark.operators.tag_statistics import count_tag_frequencies
from reelmark.operators.tagging import Tagger, tag_text_requests
from reelmark.sources.scratch import materialize, materialize_with_count

_HIT_COLUMNS = ("movie_id", "title", "release_year", "rating", "match_count")


def with_match_count(
    catalog: DataFrame, query_mask: int, min_match: int = 1
) -> DataFrame:
    """Return the movies that share at least ``min_match`` tags with a query, with their ``match_count``."""
    scored = catalog.withColumn(
        "match_count", shared_tag_count("tag_mask", F.lit(query_mask))
    )
    return scored.filter(F.col("match_count") >= min_match)


def search(
    catalog: DataFrame,
    vocabulary: Vocabulary,
    tags: Iterable[str | None],
    limit: int = DEFAULT_HITS,
    min_match: int = 1,
) -> DataFrame:
    """Run one query in a single scan, in which each task keeps only its top ``limit`` movies.

    With ``min_match=0``, a short result is padded with top-rated movies that share no tag.
    """
    top_hits = (
        with_match_count(catalog, vocabulary.mask_of(tags), min_match)
        .orderBy(*_hit_order())
        .limit(max(limit, 0))
    )
    # The window only sees the top hits. A constant partition key avoids Spark's unpartitioned window warning.
    hit_rank = F.row_number().over(
        Window.partitionBy(F.isnull("match_count")).orderBy(*_hit_order())
    )
    return top_hits.select(hit_rank.alias("hit_rank"), *_HIT_COLUMNS)


def rank_all_matches(
    catalog: DataFrame, vocabulary: Vocabulary, tags: Iterable[str | None]
) -> DataFrame:
    """Rank hits like ``search``, without a limit. They can be most of the catalog, so they are ranked in parallel."""
    matches = with_match_count(catalog, vocabulary.mask_of(tags)).select(*_HIT_COLUMNS)
    ranked, _ = number_rows(matches, _hit_order(), "hit_rank")
    return ranked.select("hit_rank", *_HIT_COLUMNS)


def with_normalized_tags(requests: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """Normalize user-entered ``query_tags``: strip and lowercase each tag, then replace synonyms."""
    normalized_tags = F.transform("query_tags", lambda tag: F.lower(strip(tag)))
    return requests.withColumn(
        "query_tags", replace_synonyms(normalized_tags, synonyms)
    )


def encode_search_requests(
    requests: DataFrame, vocabulary: Vocabulary, *extra_columns: str
) -> DataFrame:
    """Encode logged requests as ``request_id``, ``query_mask`` and ``depth`` (the number of hits requested)."""
    depth = F.coalesce("max_hits", F.lit(DEFAULT_HITS))
    return requests.filter(F.isnotnull("query_tags") & (depth > 0)).select(
        "request_id",
        vocabulary.encode("query_tags").alias("query_mask"),
        depth.alias("depth"),
        *extra_columns,
    )


def run_searches(
    searches: DataFrame,
    catalog: DataFrame,
    *movie_columns: str,
    store: SubsetIndexCache | None = None,
) -> DataFrame:
    """Return the hits of each search, with the catalog's ``movie_columns``. Duplicate searches run only once."""
    hits = find_top_matches(searches, catalog, store=store).withColumnRenamed(
        "score", "match_count"
    )
    if movie_columns:
        hits = lookup(hits, catalog.select("movie_id", *movie_columns), "movie_id")
    return _join_hits_to_requests(hits, searches).select(
        "request_id", "hit_rank", "movie_id", *movie_columns, "match_count"
    )


def search_batch(
    requests: DataFrame, catalog: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Run every logged tag search and return the hits with their titles."""
    return run_searches(
        _materialize_distinct_searches(requests, vocabulary), catalog, "title"
    )


def recommend(
    requests: DataFrame, catalog: DataFrame, tagger: Tagger, count: int = DEFAULT_HITS
) -> DataFrame:
    """Recommend movies for free-text requests by searching for the tags the model extracts from each."""
    searches = tag_text_requests(requests, tagger).select(
        "request_id",
        tagger.vocabulary.encode("tags").alias("query_mask"),
        F.lit(count).alias("depth"),
    )
    return run_searches(materialize_with_count(searches), catalog, "title")


def search_by_rarity(
    requests: DataFrame, catalog: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Run every logged tag search, weighting shared tags by IDF: ln(1 + tagged movies / movies with the tag)."""
    tagged_count, frequencies = count_tag_frequencies(catalog, vocabulary)
    bit_weights = [
        math.log(1 + tagged_count / max(frequency, 1))
        for frequency in reversed(frequencies)
    ]
    searches = _materialize_distinct_searches(requests, vocabulary)
    hits = _join_hits_to_requests(
        find_top_matches(searches, catalog, bit_weights), searches
    )
    return hits.select("request_id", "hit_rank", "movie_id", "score")


def find_similar_movies(catalog: DataFrame, count: int = DEFAULT_HITS) -> DataFrame:
    """Return the top matches for each movie's tags, excluding the movie itself."""
    movies = catalog.select("movie_id", F.col("tag_mask").alias("query_mask"))
    hits = find_top_matches(movies.withColumn("depth", F.lit(count + 1)), catalog)
    neighbours = exclude_self_matches(movies, hits, "query_mask", "movie_id", count)
    return neighbours.withColumnRenamed("score", "match_count")


def compute_coverage(
    requests: DataFrame, catalog: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the request count and catalog coverage of each requested tag combination."""
    request_counts = materialize(
        requests.filter(F.isnotnull("query_tags"))
        .select("request_id", vocabulary.encode("query_tags").alias("query_mask"))
        .distinct()
        .groupBy("query_mask")
        .agg(tag_count("query_mask").alias("tag_count"), F.count("*").alias("requests"))
    )
    return request_counts.join(
        count_matches(request_counts, catalog), "query_mask", "left"
    ).fillna(0)


def compute_exposure(
    requests: DataFrame, catalog: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each catalog movie's impressions, rank statistics and distinct visitors over the logged searches."""
    searches = _materialize_distinct_searches(requests, vocabulary, "visitor_id")
    request_counts = searches.groupBy(*SEARCH_KEY, "visitor_id").agg(
        F.count("*").alias("requests")
    )
    impressions = F.col("requests")
    rank = F.col("hit_rank")
    totals = (
        lookup(
            request_counts,
            find_top_matches(searches, catalog),
            SEARCH_KEY,
            hot_keys=find_hot_keys(searches, *SEARCH_KEY),
        )
        .groupBy("movie_id")
        .agg(
            F.sum(impressions).alias("times_shown"),
            F.sum(F.when(rank == 1, impressions)).alias("times_first"),
            F.count_distinct("visitor_id").alias("visitors"),
            (F.sum(impressions * rank) / F.sum(impressions)).alias("mean_rank"),
        )
    )
    return (
        catalog.select("movie_id")
        .join(totals, "movie_id", "left")
        .fillna(0, ["times_shown", "times_first", "visitors"])
    )


def _hit_order() -> list[Column]:
    return [F.desc("match_count"), F.desc("rating"), F.asc("movie_id")]


def _join_hits_to_requests(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each request to the hits of its search, salting hot search keys."""
    return lookup(
        searches, hits, SEARCH_KEY, hot_keys=find_hot_keys(searches, *SEARCH_KEY)
    )


def _materialize_distinct_searches(
    requests: DataFrame, vocabulary: Vocabulary, *extra_columns: str
) -> DataFrame:
    """Encode, deduplicate and materialize the requests, so that the wide log is read and encoded only once."""
    return materialize_with_count(
        encode_search_requests(requests, vocabulary, *extra_columns).distinct()
    )
