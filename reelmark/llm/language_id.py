"""Language identification using a recurrent network trained on the corpus's own labels."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.arrays import flatten_bytes, ranges
from reelmark.llm.frames import (
    salted_lookup,
    temp_column_name,
    sliced_udf,
    expand_struct,
)
from reelmark.llm.gru import PADDING, ByteGru
from reelmark.operators.ordering import top_n_per_key
from reelmark.sources.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.5
# Text is fed to the network in consecutive windows of this size. Training and inference use the same size.
WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 256
_OVERSAMPLING_MARGIN = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and training sample limits.

    The sample is capped at ``rows_per_language`` documents per language and ``most_rows`` in total. Each
    document contributes an excerpt of ``excerpt_chars`` characters starting at a hash-derived offset.
    """

    rows_per_language: int = 1_000
    most_rows: int = 50_000
    excerpt_chars: int = 512
    units: int = 16
    steps: int = 200
    windows_per_step: int = 32
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are unset if there was no labelled text to train on."""

    languages: tuple[str, ...] = ()
    network: ByteGru | None = None


def train(
    docs: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded, deterministic sample of the labelled rows whose text contains a letter."""
    row_hash = F.xxhash64(F.lit(config.seed), key, text)
    start = (
        F.pmod(
            row_hash, F.greatest(F.length(text) - config.excerpt_chars, F.lit(0)) + 1
        )
        + 1
    )
    labelled = docs.filter(F.col(label).isNotNull() & _has_letter(text)).select(
        F.col(label).cast("string").alias("language"),
        F.substring(text, start, config.excerpt_chars).alias("excerpt"),
        row_hash.alias("lot"),
    )
    # Downsample each language map-side to about twice its quota, so no task receives more than that.
    language_counts = materialize(
        labelled.groupBy("language").agg(
            F.count("*").alias("rows"), F.count("*").alias("size")
        )
    )
    is_sampled = (
        F.pmod(F.xxhash64("lot"), F.col("size"))
        < 2 * config.rows_per_language + _OVERSAMPLING_MARGIN
    )
    downsampled = salted_lookup(labelled, language_counts, "language").filter(
        is_sampled
    )
    ranked = top_n_per_key(
        downsampled, ["language"], ["lot"], config.rows_per_language, "rank"
    )
    sample = ranked.orderBy("rank", "language").limit(config.most_rows).toArrow()
    if not len(sample):
        return LanguageModel()
    sample = sample.sort_by([("language", "ascending"), ("rank", "ascending")])
    languages, counts = np.unique(sample["language"].to_numpy(), return_counts=True)
    rng = np.random.default_rng(config.seed)
    network = ByteGru.untrained(len(languages), config.units, rng)
    excerpts = sample["excerpt"].combine_chunks()
    network.fit(
        _sample_training_batches(excerpts, counts, config.windows_per_step, rng),
        config.steps,
    )
    return LanguageModel(tuple(languages), network)


def detect_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean per-byte probability, and its ``score``.

    Prediction uses only the text, in full, and is case-insensitive. The result is "und" with score 0 if the
    text is null or has no letters, or if the model has no languages. Ties are broken by language sort order.
    Rows are scored independently, including duplicates. Existing columns with the output names are replaced.
    """
    return expand_struct(docs, _predict_language(model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows that ``detect_language`` assigns to ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. Text that is null or has no letters is always dropped. A model with no
    languages cannot classify text, so it keeps all other rows.
    """
    if not model.languages:
        return docs.filter(_has_letter(text))
    prediction_col = temp_column_name(docs, "language")
    is_allowed = F.col(prediction_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    is_confident = (F.col(prediction_col)["score"] >= min_score) & (
        F.col(prediction_col)["score"] > 0
    )
    return (
        docs.withColumn(prediction_col, _predict_language(model, text))
        .filter(is_allowed & is_confident)
        .drop(prediction_col)
    )


def is_held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Flag one in ``folds`` documents for evaluation, based on the CRC-32 of the id. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(True))


def _has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def _predict_language(model: LanguageModel, text: str) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.column_stack(
            [np.zeros(len(texts)), _pooled_probabilities(model, texts)]
        )
        labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    valid_text = F.when(_has_letter(text), F.col(text))
    return sliced_udf(lambda: predict, "struct<lang_pred: string, score: double>")(
        valid_text
    )


def _pooled_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean-pool language probabilities over the bytes of each text. Empty texts get all zeros."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    row_indices = np.arange(len(texts)).repeat(window_counts)
    starts = offsets[row_indices] + WINDOW_BYTES * ranges(
        np.zeros_like(window_counts), window_counts
    )
    totals = np.zeros((len(texts), len(model.languages)))
    for batch_start in range(
        0, len(row_indices) if model.languages else 0, _INFERENCE_BATCH_SIZE
    ):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        windows = _extract_padded_windows(
            data, starts[batch], offsets[row_indices[batch] + 1]
        )
        np.add.at(
            totals,
            row_indices[batch],
            model.network.probabilities(windows).sum(axis=1).T,
        )
    return totals / np.maximum(lengths, 1)[:, None]


def _sample_training_batches(
    excerpts: pa.Array, counts: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random windows and labels, sampling languages uniformly. ``excerpts`` must be sorted by language."""
    data, offsets = flatten_bytes(pc.utf8_lower(excerpts))
    while True:
        labels = rng.integers(len(counts), size=batch_size)
        row_indices = (counts.cumsum() - counts)[labels] + rng.integers(counts[labels])
        starts = rng.integers(
            offsets[row_indices],
            np.maximum(offsets[row_indices], offsets[row_indices + 1] - WINDOW_BYTES)
            + 1,
        )
        # Truncate half of the windows to mimic short texts and the final window of long texts.
        ends = np.minimum(
            offsets[row_indices + 1],
            starts + rng.integers(1, 2 * WINDOW_BYTES, batch_size),
        )
        yield _extract_padded_windows(data, starts, ends), labels


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = np.arange(WINDOW_BYTES)[:, None] + starts
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
