"""Compute catalog changes from a batch of tagged lines. The catalog has one row per title and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelmark.functions.tags import Vocabulary
from reelmark.functions.text import parse_year
from reelmark.operators.joins import find_hot_keys, lookup, filter_by_batch_keys
from reelmark.operators.ordering import first_per_key, last_per_key
from reelmark.sources.schemas import MOVIE_KEY, RATING

LINE_ORDER = ("line_id",)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the catalog key (``title``, ``release_year``) and ``refusal``, the rejection reason (null if valid)."""
    is_string_year = isinstance(lines.schema["start_year"].dataType, StringType)
    is_corrupt = F.col("is_corrupt") if "is_corrupt" in lines.columns else F.lit(False)
    reason = (
        F.when(is_corrupt, "corrupt")
        .when(F.isnull("title"), "no_title")
        .when(F.isnull("release_year"), "bad_year")
        .when(
            F.isnull("weighted_rating") | ~F.col("weighted_rating").between(0, 10),
            "bad_rating",
        )
        .when(F.isnull("summary"), "no_summary")
    )
    year = parse_year("start_year") if is_string_year else F.col("start_year")
    return lines.withColumns(
        {"title": F.col("primary_title"), "release_year": year}
    ).withColumn("refusal", reason)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.isnull("refusal"))


def refused(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``, with their original columns and the rejection reason."""
    return lines.filter(F.isnotnull("refusal")).drop(*MOVIE_KEY)


def to_catalog_rows(
    lines: DataFrame, vocabulary: Vocabulary, *extra_columns: str
) -> DataFrame:
    """Convert valid lines to the catalog schema, followed by ``extra_columns``."""
    rating = F.col("weighted_rating").cast(RATING)
    return lines.select(
        *MOVIE_KEY,
        rating.alias("rating"),
        vocabulary.encode_text("summary").alias("tag_mask"),
        *extra_columns,
    )


def deduplicate_lines(lines: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Return the first valid line for each title and year."""
    return first_per_key(
        filter_valid_lines(lines).select(
            *MOVIE_KEY, "weighted_rating", "summary", *order
        ),
        MOVIE_KEY,
        order,
    )


def exclude_existing_movies(movies: DataFrame, catalog: DataFrame) -> DataFrame:
    return lookup(movies, catalog.select(MOVIE_KEY), MOVIE_KEY, "left_anti")


def get_new_movies(
    lines: DataFrame,
    catalog: DataFrame,
    vocabulary: Vocabulary,
    order: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """Build the rows to insert from validated lines, without ids. Only new movies' summaries are parsed."""
    existing = filter_by_batch_keys(catalog, lines, MOVIE_KEY)
    return to_catalog_rows(
        deduplicate_lines(lines, order).join(existing, MOVIE_KEY, "left_anti"),
        vocabulary,
        *order,
    )


def classify_load_outcomes(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each validated line as rejected, already stored, a duplicate within the batch or an insert."""
    ids_by_movie = (
        filter_valid_lines(lines)
        .groupBy(MOVIE_KEY)
        .agg(F.min("line_id").alias("first_line_id"))
        .join(
            catalog.select(*MOVIE_KEY, F.col("movie_id").alias("stored_id")),
            MOVIE_KEY,
            "left",
        )
        .withColumn(
            "first_line_id", F.when(F.isnull("stored_id"), F.col("first_line_id"))
        )
    )
    is_valid = F.isnull("refusal")
    outcome = (
        F.when(~is_valid, F.col("refusal"))
        .when(F.isnotnull("stored_id"), "stored")
        .when(F.col("line_id") > F.col("first_line_id"), "repeat")
        .otherwise("insert")
    )
    line_keys = lines.select("line_id", "refusal", *MOVIE_KEY)
    return lookup(
        line_keys, ids_by_movie, MOVIE_KEY, "left", find_hot_keys(line_keys, *MOVIE_KEY)
    ).select(
        "line_id",
        outcome.alias("outcome"),
        *[
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("stored_id", "first_line_id")
        ],
    )


def build_upsert_rows(
    lines: DataFrame,
    catalog: DataFrame,
    vocabulary: Vocabulary,
    order: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """Build the rows to upsert from each movie's last valid line. New movies have a null ``movie_id``.

    A line without tags never overwrites existing tags, and unchanged movies are excluded.
    """
    latest = last_per_key(
        filter_valid_lines(lines).select(
            *MOVIE_KEY, "weighted_rating", "summary", *order
        ),
        MOVIE_KEY,
        order,
    )
    existing = filter_by_batch_keys(catalog, lines, MOVIE_KEY)
    existing_values = existing.select(
        *MOVIE_KEY, "movie_id", F.struct("rating", "tag_mask").alias("stored")
    )
    return (
        to_catalog_rows(latest, vocabulary, *order)
        .join(existing_values, MOVIE_KEY, "left")
        .withColumn(
            "tag_mask",
            F.coalesce(F.nullifzero("tag_mask"), "stored.tag_mask", F.lit(0)),
        )
        .filter(~F.struct("rating", "tag_mask").eqNullSafe(F.col("stored")))
        .drop("stored")
    )


def backfill_tags_from_answers(
    catalog: DataFrame, log: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each untagged movie with the mask and ``answer_id`` of its latest successful answer that has tags."""
    untagged = catalog.filter(F.col("tag_mask") == 0).drop("tag_mask")
    candidates = (
        lookup(
            log.filter(F.isnull("error_kind")),
            untagged,
            MOVIE_KEY,
            "left_semi",
            find_hot_keys(log, *MOVIE_KEY),
        )
        .select(
            *MOVIE_KEY,
            "answered_at",
            "answer_id",
            vocabulary.encode_text("final_answer").alias("tag_mask"),
        )
        .withColumn("has_tags", F.col("tag_mask") != 0)
    )
    latest = last_per_key(
        candidates, MOVIE_KEY, ["has_tags", "answered_at", "answer_id"]
    ).filter("has_tags")
    return (
        untagged.join(latest, MOVIE_KEY, "left")
        .fillna({"tag_mask": 0})
        .select(*catalog.columns, "answer_id")
    )


def rescore_movies(catalog: DataFrame, ranked: DataFrame) -> DataFrame:
    """Update ratings from the ranked titles, matching on title and year. Ties go to the lowest ``tconst``.

    The ``outcome`` is "rescored", "unchanged", or "unranked" for an unmatched movie, which keeps its rating.
    """
    candidates = ranked.select(
        "primary_title", "start_year", "tconst", F.col("weighted_rating").cast(RATING)
    )
    new_ratings = first_per_key(
        candidates.toDF(*MOVIE_KEY, "tconst", "rating"), MOVIE_KEY, ["tconst"]
    )
    outcome = F.when(F.isnull("tconst"), "unranked").when(
        F.col("rating") != F.col("old_rating"), "rescored"
    )
    return (
        catalog.withColumnRenamed("rating", "old_rating")
        .join(new_ratings, MOVIE_KEY, "left")
        .withColumns(
            {
                "rating": F.coalesce("rating", "old_rating"),
                "outcome": outcome.otherwise("unchanged"),
            }
        )
    )


def translate_mask(mask: str, old: Vocabulary, new: Vocabulary) -> Column:
    """Remap a mask from the old vocabulary to the new one, dropping tags that no longer exist."""
    new_bits = new.bits
    bit_exprs = [
        f"IF({mask} & {bit}L = 0, 0L, {new_bits[tag]}L)"
        for tag, bit in old.bits.items()
        if tag in new_bits
    ]
    return F.expr(" | ".join(["0L", *bit_exprs]))


def migrate_masks(catalog: DataFrame, old: Vocabulary, new: Vocabulary) -> DataFrame:
    """Migrate the catalog to the new vocabulary, listing each movie's ``dropped_tags`` in their old order."""
    dropped_tags = [
        F.when(F.col("tag_mask").bitwiseAND(bit) != 0, tag)
        for tag, bit in old.bits.items()
        if tag not in new.tags
    ]
    return catalog.withColumns(
        {
            "tag_mask": translate_mask("tag_mask", old, new),
            "dropped_tags": F.concat_ws(",", *dropped_tags),
        }
    )
