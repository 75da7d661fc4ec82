"""Five-stage pipeline from raw documents to training tokens, materialized as Parquet between stages.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of Parquet tables. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmark.llm import (
    decontamination,
    jaccard_join,
    language_id,
    piece_coding,
    secret_scan,
)
from reelmark.llm.queries import read_table
from reelmark.sources.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts it cannot confidently classify.

    Null texts and texts without letters are dropped. A null label only excludes the row from training. If no
    row is labelled, every text containing a letter is kept. Duplicate rows are all kept or all dropped.
    """
    return language_id.filter_by_language(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group (Jaccard threshold 0.8 on five-word shingles).

    Identical rows are deduplicated. Rows with null or blank text, or a null id, are never grouped and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    return secret_scan.redact_secrets(docs, length="n_chars")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ``ids`` and ``n_tokens``. Null text produces null ids."""
    return piece_coding.encode(docs, piece_coding.PieceModel.load()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing their outputs to the session's checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
