"""Validate, normalize and compute quality metrics for the language model's answers.

An answer log may contain exact duplicate rows; every operator counts them once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.tags import (
    MIN_ANSWER_TAGS,
    MAX_ANSWER_TAGS,
    Vocabulary,
    has_valid_tag_count,
    is_valid_answer,
    replace_synonyms,
    tag_count,
)
from reelmark.functions.text import parse_distinct_items, split_items
from reelmark.operators.joins import lookup
from reelmark.sources.schemas import MOVIE_KEY


def has_failed() -> Column:
    """Return whether a logged attempt has an error or no final answer."""
    return F.isnotnull("error_kind") | F.isnull("final_answer")


def encode_summaries(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each line's summary as item and tag counts, a tag mask and its bit string."""
    parsed = lines.select("line_id", split_items("summary").alias("items"))
    encoded = parsed.select(
        "line_id",
        F.size("items").alias("item_count"),
        vocabulary.encode("items").alias("tag_mask"),
    )
    return encoded.select(
        "line_id",
        "item_count",
        tag_count("tag_mask").alias("tag_count"),
        "tag_mask",
        vocabulary.bit_string("tag_mask").alias("bit_string"),
    )


def explode_summary_tags(lines: DataFrame, vocabulary_table: DataFrame) -> DataFrame:
    """Explode summaries into one row per line and distinct item, with a null ``tag_index`` for unknown items.

    A line without items keeps one row. Unlike masks, this works for a vocabulary of any size.
    """
    items = lines.select(
        "line_id",
        "tconst",
        F.explode_outer(parse_distinct_items("summary")).alias("tag"),
    )
    return lookup(items, vocabulary_table.select("tag", "tag_index"), "tag", "left")


def masks_from_tag_rows(
    tag_rows: DataFrame, key: str, vocabulary: Vocabulary
) -> DataFrame:
    """Aggregate rows with a ``tag_index`` into one ``tag_mask`` per key."""
    bit = F.zeroifnull(vocabulary.bit_at(F.col("tag_index").cast("int")))
    return tag_rows.groupBy(key).agg(F.bit_or(bit).alias("tag_mask"))


def merge_summaries(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return, per movie, masks of the tags on any line and of those on a majority of its tagged lines.

    Using one counter per tag keeps this to a single aggregation, regardless of the lines per movie.
    """
    majority_tags = F.filter(
        vocabulary.as_array(),
        lambda _, index: 2 * F.get("votes", index) > F.col("tagged_lines"),
    )
    return (
        lines.select("tconst", vocabulary.encode_text("summary").alias("tag_mask"))
        .groupBy("tconst")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("tag_mask") != 0).alias("tagged_lines"),
            F.bit_or("tag_mask").alias("any_mask"),
            vocabulary.count_each("tag_mask").alias("votes"),
        )
        .withColumn("majority_mask", vocabulary.encode(majority_tags))
        .drop("votes")
    )


def validate_answers(log: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a ``verdict`` for each final answer. A valid answer has 5 to 10 tags and no unknown items."""
    verdict = (
        F.when(F.col("failed"), "failed")
        .when(F.col("unknown_count") > 0, "unknown_tags")
        .when(F.col("item_count") < MIN_ANSWER_TAGS, "too_few")
        .when(F.col("item_count") > MAX_ANSWER_TAGS, "too_many")
        .otherwise("valid")
    )
    return (
        log.select(
            "answer_id",
            has_failed().alias("failed"),
            parse_distinct_items("final_answer").alias("items"),
        )
        .withColumns(
            {
                "item_count": F.size("items"),
                "unknown_count": F.size(vocabulary.unknown("items")),
            }
        )
        .select("answer_id", "item_count", "unknown_count", verdict.alias("verdict"))
        .distinct()
    )


def count_oov_words(
    log: DataFrame, vocabulary: Vocabulary, synonyms: DataFrame
) -> DataFrame:
    """Count out-of-vocabulary words and flag those that a synonym maps to a tag."""
    oov_words = F.array(
        *[
            vocabulary.unknown(parse_distinct_items(name))
            for name in ("first_answer", "final_answer")
        ]
    )
    return (
        log.select("answer_id", F.posexplode(oov_words).alias("call_no", "words"))
        .select("answer_id", "call_no", F.explode("words").alias("word"))
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if(F.col("call_no") == 0).alias("first_count"),
            F.count_if(F.col("call_no") == 1).alias("final_count"),
        )
        .join(synonyms, "word", "left")
        .withColumn(
            "is_covered", F.coalesce(vocabulary.is_tag("replacement"), F.lit(False))
        )
    )


def normalize_answers(
    log: DataFrame, vocabulary: Vocabulary, synonyms: Mapping[str, str]
) -> DataFrame:
    """Normalize first answers using only synonyms, and flag those that still need the repair call."""
    return (
        log.filter(F.isnotnull("first_answer"))
        .select("answer_id", split_items("first_answer").alias("items"))
        .withColumn("mended", vocabulary.known(replace_synonyms("items", synonyms)))
        .select(
            "answer_id",
            F.array_join("mended", ",").alias("tags"),
            F.size("mended").alias("tag_count"),
            F.size(F.array_except("mended", "items")).alias("gained_count"),
            (~has_valid_tag_count(F.size("mended"))).alias("needs_repair"),
        )
        .distinct()
    )


def summarize_repair_outcomes(log: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count, per model, the first answers that the repair call fixed, invalidated or left unchanged."""
    was_valid = F.col("was_valid")
    is_valid = F.col("is_valid")
    return (
        _diff_repairs(log)
        .select(
            "answer_id",
            "model_name",
            is_valid_answer("first", vocabulary).alias("was_valid"),
            is_valid_answer("final", vocabulary).alias("is_valid"),
            F.size("added").alias("added"),
            F.size("removed").alias("removed"),
        )
        .distinct()
        .groupBy("model_name")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(was_valid).alias("valid_first"),
            F.count_if(is_valid).alias("valid_final"),
            F.count_if(is_valid & ~was_valid).alias("repaired"),
            F.count_if(was_valid & ~is_valid).alias("broken"),
            F.count_if(F.col("added") + F.col("removed") == 0).alias("unchanged"),
            F.avg("added").alias("mean_items_added"),
        )
    )


def suggest_synonyms(
    log: DataFrame, vocabulary: Vocabulary, synonyms: DataFrame
) -> DataFrame:
    """Return the tag that the repair call most often substituted for each out-of-vocabulary word.

    Only repairs that replaced exactly one word with exactly one tag are counted.
    """
    is_single_swap = (F.size("removed") == 1) & (F.size("added") == 1)
    swap = F.when(is_single_swap, F.arrays_zip("removed", "added"))
    swap_counts = (
        _diff_repairs(log)
        .select("answer_id", F.inline(swap).alias("word", "tag"))
        .filter(~vocabulary.is_tag("word") & vocabulary.is_tag("tag"))
        .distinct()
        .groupBy("word", "tag")
        .count()
    )
    return (
        swap_counts.groupBy("word")
        .agg(
            F.max_by("tag", F.struct("count", -vocabulary.index_of("tag"))).alias(
                "suggested_tag"
            ),
            F.max("count").alias("votes"),
            F.sum("count").alias("swaps"),
        )
        .join(
            synonyms.withColumnRenamed("replacement", "listed_replacement"),
            "word",
            "left",
        )
    )


def compute_tag_reliability(log: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the probability that a tag in one answer also appears in another answer for the same movie.

    Agreement is computed per tag from counts rather than answer pairs: if v of a movie's n answers have
    the tag, the probability is (v - 1) / (n - 1). Movies are weighted equally, regardless of answer count.
    """
    movie_tag_counts = (
        log.filter(~has_failed())
        .select(
            "answer_id",
            *MOVIE_KEY,
            vocabulary.encode_text("final_answer").alias("tag_mask"),
        )
        .distinct()
        .groupBy(MOVIE_KEY)
        .agg(
            F.count_if(F.col("tag_mask") != 0).alias("answers"),
            vocabulary.count_each("tag_mask").alias("each"),
        )
        .filter(F.col("answers") > 1)
    )
    share = F.col("votes") / F.col("answers")
    weighted_agreement = share * (F.col("votes") - 1) / (F.col("answers") - 1)
    return (
        movie_tag_counts.select(
            "answers", F.posexplode("each").alias("tag_index", "votes")
        )
        .filter(F.col("votes") > 0)
        .groupBy(vocabulary.tag_at("tag_index").alias("tag"))
        .agg(
            F.count("*").alias("movies"),
            (F.sum(weighted_agreement) / F.sum(share)).alias("agreement"),
        )
    )


def _diff_repairs(log: DataFrame) -> DataFrame:
    """Return the item sets before and after each repair call, with the ``added`` and ``removed`` items."""
    return (
        log.filter(F.isnotnull("first_answer") & F.isnotnull("final_answer"))
        .withColumns(
            {
                "first": parse_distinct_items("first_answer"),
                "final": parse_distinct_items("final_answer"),
            }
        )
        .withColumns(
            {
                "added": F.array_except("final", "first"),
                "removed": F.array_except("first", "final"),
            }
        )
    )
