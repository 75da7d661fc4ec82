"""Detect benchmark contamination in training documents using only Spark's built-in functions.

A window is a contiguous span of a document with the same word count as some benchmark item. Windows and items
are fingerprinted with SimHash over their distinct words, a multi-index join finds all pairs within a Hamming
radius, and each candidate pair is verified by weighted shingle overlap.

There is a window for every start position and item size, far too many to fingerprint individually. A window
can only pass verification if enough of its shingles occur somewhere in the benchmark, so windows below that
count are pruned first. Pruning never changes the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.columns import collection_literal
from reelmark.llm import simhash
from reelmark.llm.frames import join_results, document_key_columns, named
from reelmark.operators.joins import lookup
from reelmark.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 << 20
_WEIGHT_SCALE = 1_000
_DOCUMENT_KEY = ["id", "checksum"]
# Long documents are split into overlapping segments, each keyed by the ``offset`` of its first word.
_SEGMENT_KEY = [*_DOCUMENT_KEY, "offset"]
_SEGMENT_WORDS = 512


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a window to a benchmark item.

    The fingerprints must differ in at most ``radius`` bits, and the window must contain at least
    ``min_similarity`` of the item's distinct ``shingle_words``-word shingles, by weight. A shingle found in
    d of n items has IDF weight ln(1 + n / d), which downweights boilerplate shared across items.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(
                f"{self} needs a word per shingle, a similarity in (0, 1] and a radius of 0 or more"
            )


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    key: str = "doc_id",
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the best-matching window for each document and ``benchmark`` item (item_id, text) it contains.

    The columns are the document id, ``item_id``, ``similarity``, the Hamming ``distance``, and the window's
    ``first_word`` (zero-based) and ``n_words``. Ties are broken by smallest distance, then earliest window.

    Words are case-insensitive runs of letters and digits. A document shorter than an item is one window, and
    a text shorter than a shingle is one shingle, so an item that short only matches a document with exactly
    the same words. Null texts and texts without words never match. Null ids are preserved, duplicate rows
    are reported once, and other columns are ignored. Tables derived from the benchmark are broadcast if
    their estimated size is at most ``broadcast_bytes``, and shuffled otherwise.
    """
    ranking = F.struct(
        (-F.col("similarity")).alias("worse"), "distance", "first_word", "n_words"
    )
    grouped = _find_matching_windows(
        docs, benchmark, config, key, text, broadcast_bytes
    ).groupBy(*_DOCUMENT_KEY, "item_id")
    return grouped.agg(F.min(ranking).alias("best")).select(
        F.col("id").alias(key),
        "item_id",
        (-F.col("best.worse")).alias("similarity"),
        "best.distance",
        "best.first_word",
        "best.n_words",
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    key: str = "doc_id",
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``. Other rows, including null texts and duplicates, are unchanged."""
    leaked_keys = materialize(
        _find_matching_windows(docs, benchmark, config, key, text, broadcast_bytes)
        .select(_DOCUMENT_KEY)
        .distinct()
    )
    return join_results(docs, leaked_keys, document_key_columns(key, text), "left_anti")


def _find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    key: str,
    text: str,
    broadcast_bytes: int,
) -> DataFrame:
    """Return every window that matches a benchmark item."""

    def materialize_lookup(df: DataFrame, row_bytes: Column) -> tuple[DataFrame, bool]:
        df, metrics = materialize_with_metrics(df, bytes=F.sum(row_bytes))
        can_broadcast = (metrics["bytes"] or 0) <= broadcast_bytes
        return F.broadcast(df) if can_broadcast else df, can_broadcast

    items, vocabulary = _build_weighted_items(benchmark, config)
    known_shingles, is_broadcast = materialize_lookup(
        vocabulary.groupBy(
            _shingle_hash(F.split("shingle", " "), F.lit(0), config).alias("shingle")
        ).agg(F.min("shortest").alias("shortest"), F.max("longest").alias("longest")),
        F.lit(48),
    )
    keys = F.explode(simhash.index_keys(F.col("item_bits"), config.radius)).alias("key")
    index, _ = materialize_lookup(
        items.select("item", "size", "item_bits", keys), F.lit(56)
    )
    item_shingles, _ = materialize_lookup(
        items.select("item", "item_id", "classes", "total"),
        2 * F.length(F.to_json("classes")) + 64,
    )

    texts = docs.select(
        *named(document_key_columns(key, text)), F.col(text).alias("text")
    )
    windows = _add_fingerprint(
        _find_candidate_windows(texts, known_shingles, is_broadcast, items, config),
        "bits",
    )
    bits = F.col("bits")
    item_bits = F.col("item_bits")
    candidates = (
        lookup(
            windows.withColumn("key", F.explode(simhash.probe_keys(bits))),
            index,
            ["size", "key"],
        )
        .filter(
            simhash.is_first_matching_key(F.col("key"), bits, item_bits, config.radius)
        )
        .withColumn("distance", simhash.distance(bits, item_bits))
        .filter(F.col("distance") <= config.radius)
    )
    shingles = _shingles(F.col("words"), config)
    overlap_weight = F.aggregate(
        "classes",
        F.lit(0).cast("long"),
        lambda acc, group: acc
        + group["weight"] * F.size(F.array_intersect(group["shingles"], shingles)),
    )
    return (
        lookup(candidates, item_shingles, "item")
        .withColumn("similarity", overlap_weight / F.col("total"))
        .filter(F.col("similarity") >= config.min_similarity)
        .select(
            *_DOCUMENT_KEY,
            "item_id",
            "similarity",
            "distance",
            "first_word",
            F.size("words").alias("n_words"),
        )
    )


def _build_weighted_items(
    benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize the items, with shingles grouped by weight into ``classes``, and the shingle vocabulary."""
    tokenized = (
        benchmark.select("item_id", _words(F.col("text")).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    numbered = tokenized.withColumns(
        {"item": F.monotonically_increasing_id(), "size": F.size("words")}
    )
    items, metrics = materialize_with_metrics(
        _add_fingerprint(numbered, "item_bits"), items=F.count("*")
    )
    shingles = items.withColumn(
        "shingle", F.explode(F.array_distinct(_shingles(F.col("words"), config)))
    )
    vocabulary = materialize(
        shingles.groupBy("shingle").agg(
            F.ceil(_WEIGHT_SCALE * F.log1p(metrics["items"] / F.count("*"))).alias(
                "weight"
            ),
            F.min("size").alias("shortest"),
            F.max("size").alias("longest"),
        )
    )
    item_cols = ["item", "item_id", "size", "item_bits"]
    weighted = (
        lookup(shingles, vocabulary, "shingle")
        .groupBy(*item_cols, "weight")
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy(item_cols)
        .agg(
            F.collect_list(F.struct("weight", "shingles")).alias("classes"),
            F.sum(F.col("weight") * F.size("shingles")).alias("total"),
            F.max("weight").alias("heaviest"),
        )
    )
    return materialize(weighted), vocabulary


def _split_into_segments(texts: DataFrame, max_window_size: int) -> DataFrame:
    """Split each text into segments of ``words`` that overlap enough for every window to fit within one."""
    stride = max(_SEGMENT_WORDS, 2 * max_window_size)
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("words") - max_window_size, F.lit(0)), F.lit(stride)
    )
    return (
        texts.select(*_DOCUMENT_KEY, _words(F.col("text")).alias("words"))
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "words", F.slice("words", F.col("offset") + 1, stride + max_window_size)
        )
    )


def _find_candidate_windows(
    texts: DataFrame,
    known_shingles: DataFrame,
    is_broadcast: bool,
    items: DataFrame,
    config: MatchConfig,
) -> DataFrame:
    """Return the ``words`` of each window with enough hits in ``known_shingles`` to match an item of its ``size``."""
    min_hits = F.ceil(
        config.min_similarity * F.col("total") / F.col("heaviest") * (1 - 1e-12)
    )
    # Safe to collect: n distinct item sizes require at least n * n / 2 words in total, so this list is short.
    thresholds = [
        row.asDict()
        for row in items.groupBy("size").agg(F.min(min_hits).alias("need")).collect()
    ]

    segments = _split_into_segments(
        texts,
        max((row["size"] for row in thresholds), default=0) + config.shingle_words,
    )
    candidate_segments = (
        segments.withColumn("place", F.explode(_shingle_starts(F.col("words"), config)))
        .withColumn("shingle", _shingle_hash(F.col("words"), F.col("place"), config))
        .join(known_shingles, "shingle")
        .groupBy(_SEGMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("place")).alias("places"),
            F.min("shortest").alias("shortest"),
            F.max("longest").alias("longest"),
            F.first("words").alias("words"),
        )
    )
    if not is_broadcast:
        # Join the words back afterwards to avoid shuffling a copy of the segment with every shingle.
        candidate_segments = lookup(
            segments, candidate_segments.drop("words"), _SEGMENT_KEY
        )
    sizes = F.filter(
        collection_literal(thresholds, "array<struct<size: int, need: int>>"),
        lambda row: row["size"].between(F.col("shortest"), F.col("longest"))
        & (row["need"] <= F.size("places")),
    )
    last_start = F.greatest(F.size("words") - F.col("size"), F.lit(0))
    starts = _window_starts(
        F.col("places"), F.col("size"), F.col("need"), last_start, config
    )
    return (
        candidate_segments.select(*_SEGMENT_KEY, "words", "places", F.inline(sizes))
        .select(*_SEGMENT_KEY, "words", "size", F.explode(starts).alias("start"))
        .withColumn("words", F.slice("words", F.col("start") + 1, F.col("size")))
        .withColumn("first_word", F.col("offset") + F.col("start"))
    )


def _window_starts(
    positions: Column,
    size: Column,
    min_hits: Column,
    last_start: Column,
    config: MatchConfig,
) -> Column:
    """Return the starts of ``size``-word windows with at least ``min_hits`` of the shingles at sorted ``positions``."""
    max_offset = F.greatest(size - config.shingle_words, F.lit(0))

    def get_starts_for_first_hit(position: Column, index: Column) -> Column:
        last_required_hit = F.get(positions, index + min_hits - 1)
        first = F.greatest(
            F.get(positions, index - 1) + 1, last_required_hit - max_offset, F.lit(0)
        )
        last = F.least(position, last_start)
        return F.when(
            last_required_hit.isNotNull() & (first <= last), F.sequence(first, last)
        ).otherwise(F.array())

    return F.flatten(F.transform(positions, get_starts_for_first_hit))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _add_fingerprint(df: DataFrame, output_col: str) -> DataFrame:
    hashed = df.withColumn(
        "hashes", F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))
    )
    return hashed.withColumn(output_col, simhash.fingerprint(F.col("hashes"))).drop(
        "hashes"
    )


def _shingle_starts(words: Column, config: MatchConfig) -> Column:
    return F.sequence(
        F.lit(0), F.greatest(F.size(words) - config.shingle_words, F.lit(0))
    )


def _shingles(words: Column, config: MatchConfig) -> Column:
    starts = _shingle_starts(words, config)
    return F.transform(
        starts,
        lambda start: F.array_join(
            F.slice(words, start + 1, config.shingle_words), " "
        ),
    )


def _shingle_hash(words: Column, start: Column, config: MatchConfig) -> Column:
    """Hash a shingle without building its string. Out-of-range words are null and do not affect the hash."""
    return F.xxhash64(
        *[F.get(words, start + offset) for offset in range(config.shingle_words)]
    )
