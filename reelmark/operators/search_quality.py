"""Evaluate tag search and vector search on text queries, using visitor-supplied tags as relevance labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.tags import shared_tag_count
from reelmark.functions.vectors import DEFAULT_COLLECTION
from reelmark.models.base import EmbeddingClient, Model
from reelmark.operators import tag_search, vector_search
from reelmark.operators.hits import DEFAULT_HITS
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.tag_overlap import find_top_matches
from reelmark.operators.tagging import Tagger
from reelmark.sources.scratch import materialize

BY_TAGS, BY_VECTOR = "tags", "vector"


def evaluate(
    requests: DataFrame,
    catalog: DataFrame,
    points: DataFrame,
    tagger: Tagger,
    embedder: Model[EmbeddingClient],
    count: int = DEFAULT_HITS,
    collection: str = DEFAULT_COLLECTION,
) -> DataFrame:
    """Compute ``hit_count``, ``dcg`` and ``ndcg`` per ``method`` for each request with text and a known tag.

    The search methods receive only the text. A hit's gain is the number of tags its movie shares with the
    request, or zero if the movie appeared in an earlier hit. ``ndcg`` is null when no movie is relevant.
    """
    labelled_requests = materialize(
        requests.filter(F.isnotnull("query_text"))
        .select(
            "request_id",
            "query_text",
            tagger.vocabulary.encode("query_tags").alias("query_mask"),
        )
        .filter(F.col("query_mask") != 0)
        .distinct()
    )
    labels = labelled_requests.drop("query_text")
    text_queries = labelled_requests.select(
        "request_id", "query_text", F.lit(collection).alias("collection_name")
    )
    nearest_points = vector_search.search_texts(
        text_queries, points, embedder, count
    ).dropna(subset="point_id")
    hits_by_method = {
        BY_TAGS: tag_search.recommend(text_queries, catalog, tagger, count),
        BY_VECTOR: lookup(
            nearest_points, points.select("point_id", "movie_id"), "point_id"
        ),
    }
    tag_hits, vector_hits = (
        method_hits.select(
            "request_id", F.lit(method).alias("method"), "hit_rank", "movie_id"
        )
        for method, method_hits in hits_by_method.items()
    )
    hits = materialize(
        tag_hits.union(vector_hits)
        .groupBy("request_id", "method", "movie_id")
        .agg(F.min("hit_rank").alias("hit_rank"), F.count("*").alias("hits"))
    )
    actual_dcg = (
        lookup(
            hits,
            catalog.select("movie_id", "tag_mask"),
            "movie_id",
            "left",
            find_hot_keys(hits, "movie_id"),
        )
        .join(labels, "request_id")
        .groupBy("request_id", "method")
        .agg(
            F.sum("hits").alias("hits"),
            _dcg(shared_tag_count("tag_mask", "query_mask")).alias("dcg"),
        )
    )
    ideal_hits = find_top_matches(labels.withColumn("depth", F.lit(count)), catalog)
    ideal_dcg = ideal_hits.groupBy("query_mask").agg(
        _dcg(F.col("score")).alias("ideal")
    )
    return (
        lookup(
            labels, ideal_dcg, "query_mask", "left", find_hot_keys(labels, "query_mask")
        )
        .withColumn("method", F.explode(F.array(*map(F.lit, hits_by_method))))
        .join(actual_dcg, ["request_id", "method"], "left")
        .select(
            "request_id",
            "method",
            F.zeroifnull("hits").cast("int").alias("hit_count"),
            F.zeroifnull("dcg").alias("dcg"),
            (F.zeroifnull("dcg") / F.col("ideal")).alias("ndcg"),
        )
    )


def compare_methods(scores: DataFrame) -> DataFrame:
    """Return each method's mean ``ndcg`` and its fraction of requests with no hits."""
    return scores.groupBy("method").agg(
        F.count("*").alias("requests"),
        F.avg("ndcg").alias("mean_ndcg"),
        F.avg((F.col("hit_count") == 0).cast("int")).alias("share_without_hits"),
    )


def _dcg(gain: Column) -> Column:
    return F.sum(gain / F.log2(F.col("hit_rank") + 1))
