"""Persistent vector collection synced with the catalog: one point per movie, with title and year in its payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.tags import Vocabulary
from reelmark.functions.vectors import DEFAULT_COLLECTION, DIMENSIONS, is_nonzero_vector
from reelmark.jobs.failures import TooManyFailuresError
from reelmark.models.base import EmbeddingClient, Model
from reelmark.operators.embedding import embed_texts
from reelmark.operators.joins import find_hot_keys, lookup, filter_by_batch_keys
from reelmark.operators.ordering import last_per_key, next_id, number_rows
from reelmark.sources import schemas, storage
from reelmark.sources.schemas import BOOLEAN, LONG, MOVIE_KEY, TIMESTAMP
from reelmark.sources.scratch import materialize, scratch_scope
from reelmark.sources.stored_table import StoredTable

# A delete takes precedence over any other change to the same movie, regardless of timestamp.
_VERSION_COLUMNS = ["deleted", "changed_at", "change_id"]
_MOVIES_SCHEMA = schemas.extend_schema(
    schemas.MOVIE_CATALOG, deleted=BOOLEAN, changed_at=TIMESTAMP, change_id=LONG
)
_POINTS_SCHEMA = schemas.extend_schema(schemas.MOVIE_VECTORS, is_new=BOOLEAN)


class SyncedCollection:
    """A vector store at ``path`` whose collection ``name`` is kept in sync with the catalog.

    Seed points keep their original content and embedding. Points created by the sync are marked
    ``is_new``; they embed the movie's title and tags and are re-embedded whenever those change.

    The latest version of every movie is also stored, including deleted movies, so a late-arriving change
    cannot overwrite a newer one. Deleted points leave an id-only tombstone, so ids are never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vocabulary: Vocabulary,
        embedder: Model[EmbeddingClient],
        name: str = DEFAULT_COLLECTION,
        dimensions: int = DIMENSIONS,
    ):
        self.movies = StoredTable(
            spark, storage.join_uri(path, "movies"), _MOVIES_SCHEMA, key=["movie_id"]
        )
        self.points = StoredTable(
            spark, storage.join_uri(path, "points"), _POINTS_SCHEMA, key=["point_id"]
        )
        self.vocabulary = vocabulary
        self.embedder = embedder
        self.name = name
        self.dimensions = dimensions

    def create(self, catalog: DataFrame, points: DataFrame) -> SyncedCollection:
        """Seed the store with ``points`` and sync it with ``catalog``, unless it is already initialized."""
        if not self.movies.exists():
            self.points.create(points.withColumn("is_new", F.lit(False)))
            movies = catalog.withColumn("deleted", F.lit(False)).to(_MOVIES_SCHEMA)
            with scratch_scope(catalog.sparkSession):
                self._align(movies, self._members())
            self.movies.create(movies)
        return self

    def read(self) -> DataFrame:
        """Return the points of all collections, excluding tombstones."""
        return self.points.read().dropna(subset="collection_name")

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of catalog changes. Changes may be out of order, duplicated or split across batches."""
        versions = filter_by_batch_keys(
            self.movies.read(), changes, ["movie_id"]
        ).unionByName(changes.select(_MOVIES_SCHEMA.names))
        latest = materialize(last_per_key(versions, ["movie_id"], _VERSION_COLUMNS))
        self.movies.merge(latest)
        self._align(
            latest, filter_by_batch_keys(self._members(), changes, ["movie_id"])
        )

    def _members(self) -> DataFrame:
        return self.points.read().filter(F.col("collection_name") == self.name)

    def _align(self, movies: DataFrame, points: DataFrame) -> None:
        """Upsert a point for each non-deleted movie and tombstone the remaining ``points``, in a single commit."""
        current_points = last_per_key(
            points.filter(is_nonzero_vector("embedding")), ["movie_id"], ["point_id"]
        )
        embedding_text = F.concat_ws(" ", "title", self.vocabulary.decode("tag_mask"))
        desired_points = materialize(
            movies.filter(~F.col("deleted"))
            .join(current_points, "movie_id", "left")
            .fillna({"is_new": True, "collection_name": self.name})
            .withColumn(
                "content",
                F.when(F.col("is_new"), embedding_text).otherwise(
                    F.col("payload.content")
                ),
            )
        )
        payload = F.struct(*MOVIE_KEY, "content")
        is_embedded = F.isnotnull("point_id") & F.col("content").eqNullSafe(
            F.col("payload.content")
        )
        embedded = self._embedded(desired_points.filter(~is_embedded))
        first_id = next_id(self.points.read(), "point_id")
        inserts, _ = number_rows(
            embedded.filter(F.isnull("point_id")), ["movie_id"], "point_id", first_id
        )

        retained = desired_points.filter(is_embedded).unionByName(
            embedded.dropna(subset="point_id")
        )
        upserts = (
            retained.filter(~payload.eqNullSafe(F.col("payload")))
            .unionByName(inserts)
            .withColumn("payload", payload)
        )
        tombstones = points.select("point_id").join(retained, "point_id", "left_anti")
        self.points.merge(upserts.unionByName(tombstones, allowMissingColumns=True))

    def _embedded(self, movies: DataFrame) -> DataFrame:
        """Compute each movie's ``embedding`` from its ``content``, dropping movies with nothing to embed."""
        vectors = embed_texts(movies, "content", self.embedder, self.dimensions)
        if failure_count := vectors.dropna(subset="error_kind").count():
            raise TooManyFailuresError(
                f"{failure_count} texts could not be embedded, so no point was changed"
            )
        embeddings = vectors.filter(is_nonzero_vector("vector")).select(
            "content", F.col("vector").alias("embedding")
        )
        hot_keys = find_hot_keys(movies, "content")
        return materialize(
            lookup(movies.drop("embedding"), embeddings, "content", hot_keys=hot_keys)
        )
