"""Predict a movie's tags from its embedding, with one ridge regression per tag.

All the regressions share their normal equations, so training is a single pass over the points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.tags import Vocabulary
from reelmark.functions.vectors import DIMENSIONS, is_nonzero_vector, unit_matrix
from reelmark.learning import common
from reelmark.operators.joins import lookup
from reelmark.sources import storage
from reelmark.sources.scratch import materialize


@dataclass(frozen=True)
class VectorTagger:
    """Linear tag classifier. ``coefficients`` has a column per tag, and a row per dimension followed by the intercept."""

    vocabulary: Vocabulary
    coefficients: list[list[float]]
    train_counts: list[float]

    @classmethod
    def train(
        cls,
        points: DataFrame,
        vocabulary: Vocabulary,
        dimensions: int = DIMENSIONS,
        l2_penalty: float = 1.0,
    ) -> VectorTagger:
        """Fit on rows with an ``embedding`` and a ``tag_mask``."""
        num_terms = dimensions + 1
        bit_shifts = np.arange(vocabulary.width)[::-1]
        shape = (num_terms, num_terms + vocabulary.width)

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                features = np.hstack(
                    [unit_matrix(batch["embedding"]), np.ones((batch.num_rows, 1))]
                )
                labels = (batch["tag_mask"].to_numpy()[:, None] >> bit_shifts) & 1
                total += features.T @ np.hstack([features, labels])
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

        partial_sums = points.select("embedding", "tag_mask").mapInArrow(
            compute_moments, "cell long, value double"
        )
        sums_by_cell = dict(partial_sums.groupBy("cell").sum("value").collect())
        moments = np.reshape(
            [sums_by_cell.get(cell, 0.0) for cell in range(shape[0] * shape[1])], shape
        )
        coefficients = np.linalg.solve(
            moments[:, :num_terms] + l2_penalty * np.eye(num_terms),
            moments[:, num_terms:],
        )
        return cls(vocabulary, coefficients.tolist(), moments[-1, num_terms:].tolist())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorTagger:
        params = storage.read_json(spark, storage.join_uri(folder, "model.json"))
        return cls(
            Vocabulary(tuple(params["tags"])),
            params["coefficients"],
            params["train_counts"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        params = {
            "tags": self.vocabulary.tags,
            "coefficients": self.coefficients,
            "train_counts": self.train_counts,
        }
        storage.write_json(spark, storage.join_uri(folder, "model.json"), params)

    def predict(
        self, embedding_col: str, count: int = common.NUM_PREDICTED_TAGS
    ) -> Column:
        """Return the top ``count`` tags for a non-zero embedding, highest score first."""
        *weights, intercept = self.coefficients
        top_indices = common.top_k_by_linear_score(
            embedding_col, np.array(weights), np.array(intercept), count, unit_matrix
        )
        return F.transform(top_indices, self.vocabulary.tag_at)


def learn(
    points: DataFrame, catalog: DataFrame, vocabulary: Vocabulary, folder: str
) -> common.TrainingResult:
    """Train on 80% of the tagged movies, save the model in ``folder``, and tag every point.

    The split is by movie, so that points from one movie never appear in both the training and test sets.
    """
    nonzero_points = points.filter(is_nonzero_vector("embedding"))
    split = common.data_split(F.col("tag_mask") != 0, F.col("movie_id") % 5 == 0)
    labelled = materialize(
        lookup(
            nonzero_points, catalog.select("movie_id", "tag_mask"), "movie_id", "left"
        ).select("point_id", "embedding", "tag_mask", split)
    )
    tagger = VectorTagger.train(
        labelled.filter(common.in_split(common.TRAIN)), vocabulary
    )
    tagger.save(points.sparkSession, folder)
    predictions = labelled.withColumn("tags", tagger.predict("embedding"))
    report = common.evaluate_precision(
        predictions, vocabulary, tagger.train_counts, common.NUM_PREDICTED_TAGS
    )
    return common.save_report(
        common.explode_tags(predictions, "point_id", "data_split"), report, folder
    )
