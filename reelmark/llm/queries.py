"""``(spark, data_dir)`` queries that run each corpus operator over a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.llm import language_id, piece_coding
from reelmark.llm.chat import format_chats
from reelmark.llm.decontamination import find_leaks
from reelmark.llm.grid_join import link_near_vectors
from reelmark.llm.jaccard_join import SimilarityConfig, group_near_duplicates
from reelmark.llm.secret_scan import GENERIC_KINDS, find_secrets
from reelmark.llm.sharding import shuffle_into_shards
from reelmark.llm.substring_dedup import remove_duplicate_substrings
from reelmark.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from reelmark.sources import storage

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(storage.join_uri(data_dir, f"{table_name}.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the rest."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping any that is a prefix of a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = piece_coding.PieceModel.load()
    decoded = piece_coding.decode(
        piece_coding.encode(read_table(spark, data_dir, "documents"), model), model
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, its component, and whether it is kept."""
    linked = link_near_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that it contains."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a hash for the generic kinds, and spans for all kinds."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    generic_names = [kind.name for kind in GENERIC_KINDS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in generic_names
        ],
        F.sha2(format_spans(filter_by_kind(*generic_names)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of the documents shuffled into 40 shards with equal row counts.

    ``grown_shard`` is always null because a uniform shuffle reassigns rows when a shard is added.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, SHARDS).select(
        "doc_id",
        (_text_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.train(documents.filter(~language_id.is_held_out()))
    held_out = language_id.is_held_out().alias("held_out")
    return language_id.detect_language(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
