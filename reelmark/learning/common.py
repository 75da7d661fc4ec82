"""Data splits, tag ranking and evaluation shared by the learners."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.tags import Vocabulary, shared_tag_count
from reelmark.functions.vectors import as_matrix, matrix_to_list_array
from reelmark.sources import storage

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
NUM_PREDICTED_TAGS = 5


class TrainingResult(NamedTuple):
    """A model's predictions and its evaluation metrics on the test set."""

    predictions: DataFrame
    report: dict


def data_split(is_labelled: Column, is_held_out: Column) -> Column:
    return (
        F.when(is_labelled, F.when(is_held_out, TEST).otherwise(TRAIN))
        .otherwise(UNLABELLED)
        .alias("data_split")
    )


def in_split(name: str) -> Column:
    return F.col("data_split") == name


def top_k_by_linear_score(
    features_col: str,
    weights: np.ndarray,
    bias: np.ndarray,
    count: int,
    to_matrix: Callable = as_matrix,
) -> Column:
    """Return the indices of the ``count`` highest values of ``features_col @ weights + bias``, highest first."""

    @F.arrow_udf("array<int>")
    def top_k_indices(batch: pa.Array) -> pa.Array:
        scores = to_matrix(batch) @ weights + bias
        return matrix_to_list_array(
            np.argsort(-scores, axis=1, kind="stable")[:, :count].astype(np.int32)
        )

    return top_k_indices(features_col)


def explode_tags(predictions: DataFrame, key_col: str, extra_col: str) -> DataFrame:
    """Explode the ``tags`` array into one row per tag, with a 1-based ``tag_rank``."""
    exploded = predictions.select(
        key_col, extra_col, F.posexplode_outer("tags").alias("position", "tag")
    )
    return exploded.select(
        key_col, (F.col("position") + 1).alias("tag_rank"), extra_col, "tag"
    )


def evaluate_precision(
    predictions: DataFrame,
    vocabulary: Vocabulary,
    train_counts: list[float],
    count: int,
) -> dict:
    """Compute test precision against ``tag_mask`` for the predicted ``tags`` and a most-frequent-tags baseline."""
    baseline_tags = [
        vocabulary.tags[index]
        for index in np.argsort(-np.asarray(train_counts), kind="stable")[:count]
    ]

    def precision(mask: Column) -> Column:
        return F.avg(shared_tag_count("tag_mask", mask) / count)

    metrics = predictions.filter(in_split(TEST)).agg(
        F.count("*").alias("test_rows"),
        precision(vocabulary.encode("tags")).alias("precision"),
        precision(F.lit(vocabulary.mask_of(baseline_tags))).alias("baseline_precision"),
    )
    return metrics.first().asDict()


def save_report(predictions: DataFrame, report: dict, folder: str) -> TrainingResult:
    """Log the evaluation report and write it to the model folder."""
    log.info("Saved a model to %s: %s", folder, report)
    storage.write_json(
        predictions.sparkSession, storage.join_uri(folder, "report.json"), report
    )
    return TrainingResult(predictions, report)
