"""Train a model into its own folder, and load it later for batch inference."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelmark.functions.text import is_blank
from reelmark.functions.vectors import is_nonzero_vector
from reelmark.learning import rating_model, request_tagger, vector_tagger
from reelmark.learning.common import TrainingResult
from reelmark.sources.warehouse import Warehouse


class Learner(NamedTuple):
    """Training and prediction functions. Each takes a warehouse and model folder, and reads only the tables it needs."""

    learn: Callable[[Warehouse, str], TrainingResult]
    predict: Callable[[Warehouse, str], DataFrame]


def _learn_ratings(tables: Warehouse, folder: str) -> TrainingResult:
    return rating_model.train_model(
        tables.titles, tables.ratings, tables.credits, folder
    )


def _predict_ratings(tables: Warehouse, folder: str) -> DataFrame:
    return rating_model.RatingModel.load(tables.spark, folder).predict(
        tables.titles, tables.credits
    )


def _learn_request_tags(tables: Warehouse, folder: str) -> TrainingResult:
    return request_tagger.learn(tables.requests, tables.vocabulary, folder)


def _predict_request_tags(tables: Warehouse, folder: str) -> DataFrame:
    texts = (
        tables.requests.filter(~is_blank("query_text")).select("query_text").distinct()
    )
    return request_tagger.RequestTagger.load(tables.spark, folder).predict(texts)


def _learn_vector_tags(tables: Warehouse, folder: str) -> TrainingResult:
    return vector_tagger.learn(tables.points, tables.catalog, tables.vocabulary, folder)


def _predict_vector_tags(tables: Warehouse, folder: str) -> DataFrame:
    tags = vector_tagger.VectorTagger.load(tables.spark, folder).predict("embedding")
    return tables.points.filter(is_nonzero_vector("embedding")).select(
        "point_id", tags.alias("tags")
    )


LEARNERS = {
    "ratings": Learner(_learn_ratings, _predict_ratings),
    "request-tags": Learner(_learn_request_tags, _predict_request_tags),
    "vector-tags": Learner(_learn_vector_tags, _predict_vector_tags),
}
