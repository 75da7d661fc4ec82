"""Read the service's Parquet tables by name from a warehouse directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmark.functions.tags import MAX_TAGS, Vocabulary
from reelmark.sources import schemas, storage
from reelmark.sources.literals import create_small_dataframe

MAX_SYNONYMS = 10_000


def load_vocabulary(df: DataFrame) -> Vocabulary:
    """Load the vocabulary from a ``(tag, tag_index, offered)`` table, collecting at most ``MAX_TAGS + 1`` rows."""
    rows = sorted(df.take(MAX_TAGS + 1), key=lambda row: row.tag_index)
    vocabulary = Vocabulary(
        tags=tuple(row.tag for row in rows),
        withheld=frozenset(row.tag for row in rows if not row.offered),
    )
    if [row.tag_index for row in rows] != list(range(len(rows))):
        raise ValueError("tag_index must count from 0 without gaps or repeats")
    return vocabulary


def vocabulary_to_dataframe(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Convert a vocabulary to a DataFrame. This is the inverse of ``load_vocabulary``."""
    rows = [
        (tag, index, tag not in vocabulary.withheld)
        for index, tag in enumerate(vocabulary.tags)
    ]
    return create_small_dataframe(spark, rows, schemas.TAG_VOCABULARY)


def load_synonyms(df: DataFrame) -> dict[str, str]:
    """Load the manually maintained ``(word, replacement)`` mapping. Raise if too large to embed in a query plan."""
    rows = df.take(MAX_SYNONYMS + 1)
    if len(rows) > MAX_SYNONYMS:
        raise ValueError(f"A synonym list may have at most {MAX_SYNONYMS} entries")
    return {row.word: row.replacement for row in rows}


class Warehouse:
    """Reads ``<folder>/<table>.parquet`` (a file or a directory) with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return storage.join_uri(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    @cached_property
    def titles(self) -> DataFrame:
        return self.table("title_basics")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("title_ratings")

    @cached_property
    def credits(self) -> DataFrame:
        return self.table("title_credits")

    @cached_property
    def updates(self) -> DataFrame:
        return self.table("rating_updates")

    @cached_property
    def answers(self) -> DataFrame:
        return self.table("model_answers")

    @cached_property
    def tagged(self) -> DataFrame:
        return self.table("tagged_movies")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("movie_catalog")

    @cached_property
    def points(self) -> DataFrame:
        return self.table("movie_vectors")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("search_requests")

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return load_vocabulary(self.table("tag_vocabulary"))

    @cached_property
    def synonyms(self) -> dict[str, str]:
        return load_synonyms(self.table("tag_synonyms"))
