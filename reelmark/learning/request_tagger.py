"""Predict tags for free text using per-word weights learned from the search log.

The model is a table with one row per word, so it scales with the number of distinct words and does not
have to fit in memory. Training is an aggregation and scoring is a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.columns import collection_literal, digest
from reelmark.functions.tags import Vocabulary
from reelmark.functions.text import is_blank
from reelmark.learning import common
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.tag_statistics import count_tag_frequencies
from reelmark.sources import storage
from reelmark.sources.scratch import materialize

# Pseudocount of texts that smooths each word's tag probabilities towards the priors.
_SMOOTHING = 2.0
# Weight of a tag's prior in its score, so texts with no informative words fall back to frequent tags.
_PRIOR_WEIGHT = 0.05


@dataclass(frozen=True)
class RequestTagger:
    """Multi-label text classifier. ``evidence`` maps each ``word`` to an array of ``weights``, one per tag."""

    vocabulary: Vocabulary
    priors: list[float]
    evidence: DataFrame

    @classmethod
    def train(
        cls, texts: DataFrame, vocabulary: Vocabulary, folder: str
    ) -> RequestTagger:
        """Fit on rows with a ``query_text`` and a non-zero ``tag_mask``, and save the model in ``folder``.

        A word's weight for a tag is the squared increase of P(tag | word) over the prior, so that one
        highly predictive word outweighs many weak ones.
        """
        spark = texts.sparkSession
        total, frequencies = count_tag_frequencies(texts, vocabulary)
        priors = [(frequency + 0.5) / (total + 1) for frequency in frequencies]

        def compute_weight(cooccurrences: Column, prior: Column) -> Column:
            gain = (cooccurrences + _SMOOTHING * prior) / (
                F.col("texts") + _SMOOTHING
            ) - prior
            return F.pow(F.greatest(gain, F.lit(0.0)), 2).cast("float")

        counts = (
            texts.select("tag_mask", F.explode(_words("query_text")).alias("word"))
            .groupBy("word")
            .agg(
                F.count("*").alias("texts"),
                vocabulary.count_each("tag_mask").alias("together"),
            )
        )
        weights = F.zip_with(
            "together", collection_literal(priors, "array<double>"), compute_weight
        )
        counts.select("word", weights.alias("weights")).write.parquet(
            storage.join_uri(folder, "words")
        )
        storage.write_json(
            spark,
            storage.join_uri(folder, "model.json"),
            {"tags": vocabulary.tags, "priors": priors},
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RequestTagger:
        params = storage.read_json(spark, storage.join_uri(folder, "model.json"))
        word_weights = spark.read.schema("word string, weights array<float>").parquet(
            storage.join_uri(folder, "words")
        )
        return cls(Vocabulary(tuple(params["tags"])), params["priors"], word_weights)

    def predict(
        self, texts: DataFrame, count: int = common.NUM_PREDICTED_TAGS
    ) -> DataFrame:
        """Add the predicted ``tags``, highest score first. ``query_text`` values must be unique."""
        keyed = texts.withColumn("text_key", digest("query_text"))
        sums_sql = ", ".join(
            f"sum(weights[{index}])" for index in range(self.vocabulary.width)
        )
        words = keyed.select("text_key", F.explode(_words("query_text")).alias("word"))
        scores = (
            lookup(words, self.evidence, "word", hot_keys=find_hot_keys(words, "word"))
            .groupBy("text_key")
            .agg(F.expr(f"array({sums_sql})").alias("scores"))
        )

        def sort_key(prior: Column, index: Column) -> Column:
            score = _PRIOR_WEIGHT * prior + F.zeroifnull(F.get("scores", index))
            return F.struct((-score).alias("order"), index.alias("index"))

        top_k = F.slice(
            F.sort_array(
                F.transform(collection_literal(self.priors, "array<double>"), sort_key)
            ),
            1,
            count,
        )
        tags = F.transform(top_k["index"], self.vocabulary.tag_at)
        return keyed.join(scores, "text_key", "left").select(
            *texts.columns, tags.alias("tags")
        )


def learn(
    requests: DataFrame, vocabulary: Vocabulary, folder: str
) -> common.TrainingResult:
    """Train on about 80% of the labelled texts, save the model in ``folder``, and tag every text."""
    texts = materialize(
        requests.filter(~is_blank("query_text"))
        .groupBy("query_text")
        .agg(F.bit_or(vocabulary.encode("query_tags")).alias("tag_mask"))
        .select(
            "*",
            common.data_split(F.col("tag_mask") != 0, F.length("query_text") % 5 == 0),
        )
    )
    tagger = RequestTagger.train(
        texts.filter(common.in_split(common.TRAIN)), vocabulary, folder
    )
    predictions = materialize(tagger.predict(texts))
    report = common.evaluate_precision(
        predictions, vocabulary, tagger.priors, common.NUM_PREDICTED_TAGS
    )
    return common.save_report(
        common.explode_tags(predictions, "query_text", "data_split"), report, folder
    )


def _words(text_col: str) -> Column:
    """Tokenize text in any Unicode script into distinct lowercase words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}-]+"), 0)
    )
