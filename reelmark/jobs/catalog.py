"""Persistent, searchable movie catalog: one row per title and year, with its rating and tag mask."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.tags import Vocabulary
from reelmark.operators import catalog as changes
from reelmark.operators.ordering import next_id, number_rows
from reelmark.operators.tagging import NO_SUMMARY
from reelmark.sources import schemas, storage
from reelmark.sources.json_lines import parse_tagged_movies, select_text_lines
from reelmark.sources.quarantine import write_quarantine
from reelmark.sources.scratch import materialize
from reelmark.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TaggedBatch:
    """A batch of tagged lines to load, with its sort columns and a quarantine directory for rejected lines."""

    lines: DataFrame
    quarantine: str
    order: Sequence[str] = changes.LINE_ORDER
    label: str = ""

    @classmethod
    def read(cls, spark: SparkSession, path: str, quarantine_dir: str) -> TaggedBatch:
        """Read a batch from a JSON Lines file or directory."""
        return cls.parse(
            select_text_lines(spark.read.text(path, recursiveFileLookup=True)),
            quarantine_dir,
        )

    @classmethod
    def parse(
        cls, raw_lines: DataFrame, quarantine_dir: str, label: str = ""
    ) -> TaggedBatch:
        """Parse lines directly from a text scan into a batch ordered by ``lineId``, then by file position.

        The result is materialized because parsing costs more than the rest of the load. Raw text
        is retained only for lines that will be rejected.
        """
        parsed = parse_tagged_movies(
            raw_lines.withColumn("read_order", F.monotonically_increasing_id())
        )
        rejected_text = F.when(F.isnotnull("refusal"), F.col("line_text"))
        lines = (
            changes.validate_lines(parsed)
            .withColumn("line_text", rejected_text)
            .select(parsed.columns)
        )
        return cls(
            materialize(lines),
            quarantine_dir,
            ("line_id", "file_uri", "split_start", "read_order"),
            label,
        )

    def without_failed_tagging(self) -> TaggedBatch:
        """Mark lines whose tagging failed for rejection, so a later load can still insert those movies."""
        return replace(
            self,
            lines=self.lines.withColumn(
                "summary", F.nullif("summary", F.lit(NO_SUMMARY))
            ),
        )

    def screen(self) -> DataFrame:
        """Validate the batch, quarantine invalid lines, and return all lines with a ``refusal`` column."""
        validated = changes.validate_lines(self.lines)
        write_quarantine(changes.refused(validated), self.quarantine, self.label)
        return validated


@dataclass(frozen=True)
class Catalog:
    """A catalog table and the vocabulary used to encode its tag masks."""

    table: StoredTable
    vocabulary: Vocabulary

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        vocabulary: Vocabulary,
        movies: DataFrame | None = None,
    ) -> Catalog:
        """Open the catalog at ``path``, or create it if missing, optionally seeded with ``movies``."""
        table = _open_table(spark, path)
        if not table.exists():
            metadata = {
                "tags": vocabulary.tags,
                "withheld": sorted(vocabulary.withheld),
            }
            storage.write_json(spark, _vocabulary_path(path), metadata)
            table.create(movies)
        elif cls.open(spark, path).vocabulary.tags != vocabulary.tags:
            raise ValueError(
                f"The catalog at {path} uses another vocabulary; migrate it first"
            )
        return cls(table, vocabulary)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Catalog:
        table = _open_table(spark, path)
        if not table.exists():
            raise FileNotFoundError(f"There is no catalog at {path}")
        metadata = storage.read_json(spark, _vocabulary_path(path))
        return cls(
            table, Vocabulary(tuple(metadata["tags"]), frozenset(metadata["withheld"]))
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def load(self, batch: TaggedBatch, commits: int = 1) -> range:
        """Insert the first valid line for each movie not yet in the catalog, and return the new ids.

        The load is idempotent: existing rows are never updated, and reloading the same lines inserts nothing.
        """
        id_ranges = list(self.load_in_steps(batch, commits))
        return range(id_ranges[0].start, id_ranges[-1].stop) if id_ranges else range(0)

    def load_in_steps(self, batch: TaggedBatch, commits: int) -> Iterator[range]:
        """Like ``load``, but yield the range of inserted ids after each commit.

        Ids are assigned sequentially and committed in line order, so rerunning an interrupted load
        assigns every movie the same id as an uninterrupted load would.
        """
        existing = self.read()
        first_id = next_id(existing, "movie_id")
        new_movies = changes.get_new_movies(
            batch.screen(), existing, self.vocabulary, batch.order
        )
        numbered, total = number_rows(new_movies, batch.order, "movie_id", first_id)
        chunk_size = max(math.ceil(total / commits), 1)
        for start in range(first_id, first_id + total, chunk_size):
            ids = range(start, min(start + chunk_size, first_id + total))
            self.table.append(
                numbered.filter(F.col("movie_id").between(ids[0], ids[-1]))
            )
            log.info("Stored %d of %d new movies", ids.stop - first_id, total)
            yield ids

    def upsert(self, batch: TaggedBatch) -> DataFrame:
        """Upsert the last valid line for each movie in a single commit, preserving existing ids.

        Returns the ``movie_id`` and ``outcome`` ("updated" or "inserted") of each changed row.
        """
        existing = self.read()
        upserts = materialize(
            changes.build_upsert_rows(
                batch.screen(), existing, self.vocabulary, batch.order
            )
        )
        is_new = F.isnull("movie_id")
        inserted, _ = number_rows(
            upserts.filter(is_new),
            batch.order,
            "movie_id",
            next_id(existing, "movie_id"),
        )
        updated = upserts.filter(~is_new).withColumn("outcome", F.lit("updated"))
        changed_rows = updated.unionByName(
            inserted.withColumn("outcome", F.lit("inserted"))
        )
        self.table.merge(changed_rows)
        return changed_rows.select("movie_id", "outcome")

    def fill_untagged(self, answers: DataFrame) -> DataFrame:
        """Backfill untagged movies from their latest usable answer, and return all previously untagged movies."""
        backfilled = materialize(
            changes.backfill_tags_from_answers(self.read(), answers, self.vocabulary)
        )
        self.table.merge(backfilled.filter(F.isnotnull("answer_id")))
        return backfilled

    def rescore(self, ranked: DataFrame) -> DataFrame:
        """Update the catalog's weighted ratings from the current ``ranked`` movies in a single commit.

        Returns every ``movie_id`` with its ``old_rating``, source ``tconst`` and ``outcome``.
        """
        rescored = materialize(changes.rescore_movies(self.read(), ranked))
        self.table.merge(rescored.filter(F.col("outcome") == "rescored"))
        return rescored.select("movie_id", "old_rating", "tconst", "outcome")

    def migrate(self, target: str, vocabulary: Vocabulary) -> tuple[Catalog, DataFrame]:
        """Copy the catalog using a new vocabulary. Return the copy and the ``dropped_tags`` of affected movies."""
        spark = self.table.spark
        if _open_table(spark, target).exists():
            raise FileExistsError(f"There is already a catalog at {target}")
        migrated = changes.migrate_masks(self.read(), self.vocabulary, vocabulary)
        dropped_tags = migrated.filter(F.col("dropped_tags") != "").select(
            "movie_id", "dropped_tags"
        )
        return Catalog.create(spark, target, vocabulary, migrated), dropped_tags


def _open_table(spark: SparkSession, path: str) -> StoredTable:
    # A search stream reads one catalog snapshot for its entire lifetime, so retention must be unlimited.
    return StoredTable(
        spark, path, schemas.MOVIE_CATALOG, key=["movie_id"], retention_seconds=math.inf
    )


def _vocabulary_path(path: str) -> str:
    return storage.join_uri(path, "vocabulary.json")
