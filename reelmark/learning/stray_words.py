"""Map out-of-vocabulary (OOV) words to tags using co-occurrence in the model's answers.

A word used in place of a tag co-occurs with the same tags as that tag does, but rarely with the tag
itself. Each candidate tag is therefore scored by the likelihood of the word's co-occurrence counts
under the tag's own co-occurrence distribution (naive Bayes).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.tags import Vocabulary
from reelmark.functions.text import parse_distinct_items
from reelmark.learning import common
from reelmark.sources import storage
from reelmark.sources.scratch import materialize

# Pseudocount that smooths each tag's co-occurrence distribution towards the priors.
_SMOOTHING = 20.0
# How often a word co-occurs with the tag it replaces, relative to that tag's overall frequency.
_OWN_TAG_COOCCURRENCE = 0.1
_MIN_TEST_ANSWERS = 20


def learn(
    answer_log: DataFrame,
    vocabulary: Vocabulary,
    synonyms: DataFrame,
    folder: str,
    count: int = 3,
    min_answers: int = 2,
) -> common.TrainingResult:
    """Find the top tags for each OOV word and save them in ``folder``. ``synonyms`` is only used for evaluation."""
    word_stats = materialize(
        answer_log.filter(F.isnotnull("first_answer"))
        .select("answer_id", "first_answer")
        .distinct()
        .select(parse_distinct_items("first_answer").alias("items"))
        .withColumn("tag_mask", vocabulary.encode("items"))
        .select("tag_mask", F.explode_outer("items").alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("answers"),
            vocabulary.count_each("tag_mask").alias("neighbours"),
        )
    )
    likelihoods, priors = _build_cooccurrence_profiles(word_stats, vocabulary)
    top_indices = common.top_k_by_linear_score(
        "neighbours", np.log(likelihoods).T, np.log(priors), count
    )
    oov_words = word_stats.filter(
        ~vocabulary.is_tag("word") & (F.col("answers") >= min_answers)
    )
    matches = oov_words.select(
        "word", "answers", F.transform(top_indices, vocabulary.tag_at).alias("tags")
    )

    path = storage.join_uri(folder, "words")
    matches.write.parquet(path)
    matches = answer_log.sparkSession.read.schema(matches.schema).parquet(path)
    test_words = matches.filter(F.col("answers") >= _MIN_TEST_ANSWERS).join(
        synonyms.filter(vocabulary.is_tag("replacement")), "word"
    )
    is_matched = F.array_contains("tags", F.col("replacement")).cast("int")
    report = (
        test_words.agg(
            F.count("*").alias("test_words"), F.avg(is_matched).alias("matched_share")
        )
        .first()
        .asDict()
    )
    return common.save_report(
        common.explode_tags(matches, "word", "answers"), report, folder
    )


def _build_cooccurrence_profiles(
    word_stats: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed co-occurrence distributions (one row per tag) and the tag priors."""
    cooccurrences = np.zeros((vocabulary.width, vocabulary.width))
    for row in word_stats.filter(vocabulary.is_tag("word")).collect():
        cooccurrences[vocabulary.tags.index(row.word)] = row.neighbours
    priors = (cooccurrences.diagonal() + 1) / (cooccurrences.trace() + vocabulary.width)
    likelihoods = cooccurrences + _SMOOTHING * priors
    np.fill_diagonal(
        likelihoods,
        _OWN_TAG_COOCCURRENCE
        * priors
        * (likelihoods.sum(axis=1) - cooccurrences.diagonal()),
    )
    return likelihoods / likelihoods.sum(axis=1, keepdims=True), priors
