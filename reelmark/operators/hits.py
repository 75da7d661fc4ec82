"""Post-processing for ranked hits, shared by all search types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.functions.scores import format_score
from reelmark.functions.text import preview
from reelmark.operators.joins import find_hot_keys, lookup

DEFAULT_HITS = 5

# Result page templates and messages, and the payload fields to truncate for display.
PAGE_HEADING = "🔍 **Search Results:**"
HIT_HEADING = "**%d. Match (Score: %s)**"
NO_HITS = "No similar documents found."
BLANK_QUERY = "❌ Please enter a search query."
ERROR_PREFIX = "❌ Error: "
NULL_PLACEHOLDER = "None"
TRUNCATED_FIELDS = ("text", "content")


def exclude_self_matches(
    items: DataFrame, hits: DataFrame, key: str, id_column: str, count: int
) -> DataFrame:
    """Return each item's top ``count`` hits, excluding itself, as ``hit_rank``, ``similar_id`` and ``score``.

    Items with the same ``key`` share one hit list, which needs ``count + 1`` hits to allow for a self-match.
    """
    hit_struct = F.struct("hit_rank", F.col(id_column).alias("similar_id"), "score")
    hits_by_key = hits.groupBy(key).agg(
        F.sort_array(F.collect_list(hit_struct)).alias("hits")
    )
    other_hits = F.slice(
        F.filter("hits", lambda hit: hit.similar_id != F.col(id_column)), 1, count
    )
    return (
        lookup(items, hits_by_key, key, hot_keys=find_hot_keys(items, key))
        .select(id_column, F.posexplode(other_hits).alias("position", "hit"))
        .select(
            id_column,
            (F.col("position") + 1).alias("hit_rank"),
            "hit.similar_id",
            "hit.score",
        )
    )


def format_hit_heading() -> Column:
    """Format a hit's heading from its ``hit_rank`` and ``score``."""
    return F.format_string(HIT_HEADING, "hit_rank", format_score("score"))


def render_pages(searches: DataFrame, hits: DataFrame, key: str) -> DataFrame:
    """Add ``hit_count`` and the Markdown ``page`` to each search, from its hits and their ``payload``."""
    block = F.concat_ws(
        "\n",
        format_hit_heading(),
        _format_payload_lines(hits.schema["payload"].dataType),
        F.lit(""),
    )
    blocks = F.sort_array(F.collect_list(F.struct("hit_rank", block.alias("text"))))[
        "text"
    ]
    pages = hits.groupBy(key).agg(
        F.count("*").cast("int").alias("hit_count"),
        F.concat_ws("\n", F.lit(PAGE_HEADING), F.lit(""), blocks).alias("page"),
    )
    return lookup(searches, pages, key, "left", find_hot_keys(searches, key)).fillna(
        {"hit_count": 0, "page": NO_HITS}
    )


def _format_payload_lines(payload_type) -> Column:
    """Format a struct payload as one line per field, and a null or non-struct payload as one "Content" line."""

    def format_line(name: str, value: Column) -> Column:
        return F.concat(
            F.lit(f"   {name}: "), F.coalesce(value, F.lit(NULL_PLACEHOLDER))
        )

    payload = F.col("payload")
    content_line = format_line("Content", payload.cast("string"))
    if not isinstance(payload_type, StructType):
        return content_line
    values = {name: payload[name].cast("string") for name in payload_type.names}
    lines = [
        format_line(name, preview(value) if name in TRUNCATED_FIELDS else value)
        for name, value in values.items()
    ]
    return F.when(payload.isNull(), content_line).otherwise(F.concat_ws("\n", *lines))
