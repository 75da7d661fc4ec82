"""Model training and prediction. Each model and its evaluation report are saved to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmark.learning import (
    clustering,
    rating_model,
    request_tagger,
    stray_words,
    vector_tagger,
)
from reelmark.sources.scratch import scratch_path
from reelmark.sources.warehouse import Warehouse


def cluster_movie_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group the movie vectors into 16 clusters for browsing by theme."""
    return clustering.cluster_points(
        Warehouse(spark, folder).points, scratch_path(spark, "cell_means")
    )


def learn_tags_from_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tagger on embeddings and predict five tags per point without calling the language model."""
    tables = Warehouse(spark, folder)
    return vector_tagger.learn(
        tables.points, tables.catalog, tables.vocabulary, scratch_path(spark, "model")
    ).predictions


def learn_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and predict a rating for every title, so unrated titles can also be ranked."""
    tables = Warehouse(spark, folder)
    return rating_model.train_model(
        tables.titles, tables.ratings, tables.credits, scratch_path(spark, "model")
    ).predictions


def learn_request_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Train on requests with both text and visitor-supplied tags, then predict five tags per distinct text."""
    tables = Warehouse(spark, folder)
    return request_tagger.learn(
        tables.requests, tables.vocabulary, scratch_path(spark, "model")
    ).predictions


def learn_stray_word_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the three most similar tags for each recurring out-of-vocabulary word."""
    tables = Warehouse(spark, folder)
    synonyms = tables.table("tag_synonyms")
    return stray_words.learn(
        tables.answers, tables.vocabulary, synonyms, scratch_path(spark, "model")
    ).predictions
