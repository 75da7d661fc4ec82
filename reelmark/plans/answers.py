"""Plans that parse language model answers and evaluate them against the tag vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.tags import is_valid_answer
from reelmark.functions.text import parse_distinct_items, split_items
from reelmark.operators import answers
from reelmark.plans import sql
from reelmark.sources.warehouse import Warehouse

_LINE_ITEMS = (
    f"(SELECT line_id, tconst, {sql.items('summary')} AS items FROM tagged_movies)"
)
_LINE_TAGS = (
    f"(SELECT * FROM {_LINE_ITEMS} JOIN tag_vocabulary ON list_contains(items, tag))"
)
_ANSWER_ITEMS = f"""(
    SELECT *, list_filter(final_items, lambda item: NOT list_contains(first_items, item)) AS added,
              list_filter(first_items, lambda item: NOT list_contains(final_items, item)) AS removed
    FROM (SELECT *, {sql.item_set('first_answer')} AS first_items, {sql.item_set('final_answer')} AS final_items
          FROM {sql.ANSWERS}), {sql.WORD_LISTS})"""


def summary_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each summary into trimmed items with their 1-based positions."""
    items = Warehouse(spark, folder).tagged.select(
        "line_id", F.posexplode(split_items("summary")).alias("place", "item")
    )
    return items.select("line_id", (F.col("place") + 1).alias("item_no"), "item")


SUMMARY_ITEMS_SQL = f"""
SELECT line_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM {_LINE_ITEMS}"""


def summary_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each summary's tags with their vocabulary index, dropping out-of-vocabulary items."""
    warehouse = Warehouse(spark, folder)
    return answers.explode_summary_tags(
        warehouse.tagged, warehouse.table("tag_vocabulary")
    ).filter(F.isnotnull("tag_index"))


SUMMARY_TAGS_SQL = f"SELECT line_id, tconst, tag, tag_index FROM {_LINE_TAGS}"


def movie_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the tags from all of a movie's lines into one bitmask per movie."""
    warehouse = Warehouse(spark, folder)
    tag_rows = answers.explode_summary_tags(
        warehouse.tagged, warehouse.table("tag_vocabulary")
    )
    return answers.masks_from_tag_rows(tag_rows, "tconst", warehouse.vocabulary)


MOVIE_MASKS_SQL = f"""
SELECT tconst, bit_or({sql.mask('items')}) AS tag_mask FROM {_LINE_ITEMS}, {sql.WORD_LISTS} GROUP BY tconst"""


def check_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each tagged line's summary has 5 to 10 distinct vocabulary tags and no other items."""
    warehouse = Warehouse(spark, folder)
    parsed = warehouse.tagged.select(
        "line_id", parse_distinct_items("summary").alias("items")
    )
    return parsed.select(
        "line_id", is_valid_answer("items", warehouse.vocabulary).alias("is_valid")
    )


CHECK_SUMMARIES_SQL = f"""
SELECT line_id, {sql.is_valid_answer(sql.item_set('summary'))} AS is_valid FROM tagged_movies, {sql.WORD_LISTS}"""


def encode_tag_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each summary as a tag bitmask and its bit string."""
    warehouse = Warehouse(spark, folder)
    return answers.encode_summaries(warehouse.tagged, warehouse.vocabulary)


ENCODE_TAG_MASKS_SQL = f"""
SELECT line_id, len(items)::INT AS item_count, bit_count(tag_mask)::INT AS tag_count, tag_mask,
       lpad(bin(tag_mask), 52, '0') AS bit_string
FROM (SELECT *, {sql.mask('items')} AS tag_mask FROM {_LINE_ITEMS}, {sql.WORD_LISTS})"""


def merge_movie_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each movie's summaries into a union bitmask and a majority-vote bitmask."""
    warehouse = Warehouse(spark, folder)
    return answers.merge_summaries(warehouse.tagged, warehouse.vocabulary)


MERGE_MOVIE_TAGS_SQL = f"""
WITH tags AS {_LINE_TAGS},
votes AS (SELECT tconst, {sql.TAG_BIT} AS tag_bit, count(*) AS votes FROM tags GROUP BY ALL),
lines AS (
    SELECT tconst, count(*) AS line_count, count(*) FILTER (line_id IN (SELECT line_id FROM tags)) AS tagged_lines
    FROM tagged_movies GROUP BY ALL)
SELECT tconst, line_count, tagged_lines, coalesce(sum(tag_bit), 0)::BIGINT AS any_mask,
       coalesce(sum(tag_bit) FILTER (2 * votes > tagged_lines), 0)::BIGINT AS majority_mask
FROM lines LEFT JOIN votes USING (tconst) GROUP BY ALL"""


def check_tag_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each final answer in the answer log."""
    warehouse = Warehouse(spark, folder)
    return answers.validate_answers(warehouse.answers, warehouse.vocabulary)


CHECK_TAG_ANSWERS_SQL = f"""
SELECT answer_id, len(final_items)::INT AS item_count, unknown_count,
       CASE WHEN error_kind IS NOT NULL OR final_answer IS NULL THEN 'failed' WHEN unknown_count > 0 THEN 'unknown_tags'
            WHEN item_count < 5 THEN 'too_few' WHEN item_count > 10 THEN 'too_many' ELSE 'valid' END AS verdict
FROM (SELECT *, (len(final_items) - len({sql.known_tags('final_items')}))::INT AS unknown_count FROM {_ANSWER_ITEMS})"""


def unknown_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-vocabulary words in model answers and flag those covered by a synonym."""
    warehouse = Warehouse(spark, folder)
    return answers.count_oov_words(
        warehouse.answers, warehouse.vocabulary, warehouse.table("tag_synonyms")
    )


UNKNOWN_TAGS_SQL = f"""
WITH used AS (
    SELECT unnest(list_distinct(first_items || final_items)) AS word, first_items, final_items FROM {_ANSWER_ITEMS})
SELECT word, count(*) FILTER (list_contains(first_items, word)) AS first_count,
       count(*) FILTER (list_contains(final_items, word)) AS final_count, replacement, tag IS NOT NULL AS is_covered
FROM used LEFT JOIN tag_synonyms USING (word) LEFT JOIN tag_vocabulary ON tag = replacement
WHERE word NOT IN (SELECT tag FROM tag_vocabulary) GROUP BY ALL"""


def normalize_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize first answers using the synonym table and flag those that still need the repair call."""
    warehouse = Warehouse(spark, folder)
    return answers.normalize_answers(
        warehouse.answers, warehouse.vocabulary, warehouse.synonyms
    )


NORMALIZE_TAGS_SQL = f"""
WITH named AS (
    SELECT answer_id, items, {sql.known_tags(sql.replace_synonyms('items'))} AS known
    FROM (SELECT *, {sql.items('first_answer')} AS items FROM {sql.ANSWERS} WHERE first_answer IS NOT NULL),
         {sql.WORD_LISTS})
SELECT answer_id, {sql.join_with_commas('mended')} AS tags, len(mended)::INT AS tag_count,
       len(list_filter(mended, lambda tag: NOT list_contains(items, tag)))::INT AS gained_count,
       len(mended) NOT BETWEEN 5 AND 10 AS needs_repair
FROM (SELECT *, {sql.distinct_in_order('known')} AS mended FROM named)"""


def repair_effect_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per model, how often the repair call fixes the first answer, breaks it or leaves it unchanged."""
    warehouse = Warehouse(spark, folder)
    return answers.summarize_repair_outcomes(warehouse.answers, warehouse.vocabulary)


REPAIR_EFFECT_BY_MODEL_SQL = f"""
SELECT model_name, count(*) AS attempts, count(*) FILTER (was_valid) AS valid_first,
       count(*) FILTER (is_valid) AS valid_final, count(*) FILTER (is_valid AND NOT was_valid) AS repaired,
       count(*) FILTER (was_valid AND NOT is_valid) AS broken,
       count(*) FILTER (list_sort(first_items) = list_sort(final_items)) AS unchanged,
       avg(len(added)) AS mean_items_added
FROM (SELECT *, {sql.is_valid_answer('first_items')} AS was_valid, {sql.is_valid_answer('final_items')} AS is_valid
      FROM {_ANSWER_ITEMS} WHERE first_answer IS NOT NULL AND final_answer IS NOT NULL)
GROUP BY ALL"""


def mine_tag_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest synonym table entries from the substitutions made by the repair call."""
    warehouse = Warehouse(spark, folder)
    return answers.suggest_synonyms(
        warehouse.answers, warehouse.vocabulary, warehouse.table("tag_synonyms")
    )


MINE_TAG_SYNONYMS_SQL = f"""
WITH votes AS (
    SELECT removed[1] AS word, tag, tag_index, count(*) AS n
    FROM {_ANSWER_ITEMS} JOIN tag_vocabulary ON tag = added[1]
    WHERE len(added) = 1 AND len(removed) = 1 AND NOT list_contains(all_tags, removed[1]) GROUP BY ALL)
SELECT word, first(tag ORDER BY n DESC, tag_index) AS suggested_tag, max(n) AS votes, sum(n)::BIGINT AS swaps,
       replacement AS listed_replacement
FROM votes LEFT JOIN tag_synonyms USING (word) GROUP BY ALL"""


def tag_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-tag agreement across repeated model answers for the same movie."""
    warehouse = Warehouse(spark, folder)
    return answers.compute_tag_reliability(warehouse.answers, warehouse.vocabulary)


TAG_RELIABILITY_SQL = f"""
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY title, release_year) AS n FROM {_ANSWER_ITEMS}
    WHERE error_kind IS NULL AND list_has_any(all_tags, final_items)),
votes AS (
    SELECT title, release_year, n, tag, count(*) AS v
    FROM tagged JOIN tag_vocabulary ON list_contains(final_items, tag) WHERE n > 1 GROUP BY ALL)
SELECT tag, count(*) AS movies, sum(v * (v - 1) / (n * (n - 1))) / sum(v / n) AS agreement FROM votes GROUP BY ALL"""
