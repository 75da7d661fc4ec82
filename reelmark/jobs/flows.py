"""End-to-end pipelines from raw dumps to tagged movies or a catalog, in a single Spark application.

Each stage writes its output to the run's work directory. If a stage fails, downstream stages do not run.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmark.functions.ratings import DEFAULT_THRESHOLDS, TopRatedThresholds
from reelmark.jobs.catalog import Catalog, TaggedBatch
from reelmark.jobs.failures import TOLERATE_ALL, FailurePolicy
from reelmark.jobs.ingest import DATASETS, ingest_datasets
from reelmark.jobs.rank import rank_datasets
from reelmark.jobs.tag import tag_file, tag_ranked
from reelmark.operators.ranking import score_movies
from reelmark.operators.tagging import Tagger
from reelmark.sources import schemas, storage
from reelmark.sources.delimited import read_delimited
from reelmark.sources.scratch import scratch_scope
from reelmark.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_SCORED_SCHEMA = schemas.select_fields(
    schemas.RANKED_MOVIES, "tconst", "primary_title", "start_year", "weighted_rating"
)
_TAGGED_SCHEMA = schemas.extend_schema(_SCORED_SCHEMA, summary=schemas.STRING)


@dataclass(frozen=True)
class Flow:
    """A pipeline run over the ``dumps`` directory. If ``answers`` is set, tagging reads and updates that cache."""

    spark: SparkSession
    dumps: str
    work_folder: str
    tagger: Tagger
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS
    answers: StoredTable | None = None
    failures: FailurePolicy = TOLERATE_ALL

    def to_tagged_movies(self) -> DataFrame:
        """Ingest, rank and tag, with one row per credit. Each stage overwrites its output to avoid stale data."""
        self._ingest()
        dataset_paths = (dataset.path_in(self.work_folder) for dataset in DATASETS)
        ranked_path = self._path("top_rated_weighted.csv")
        tagged_path = self._path("tagged_movies.json")
        rank_datasets(self.spark, *dataset_paths, ranked_path, self.thresholds)
        return tag_file(
            self.spark,
            ranked_path,
            tagged_path,
            self.tagger,
            self.answers,
            self.failures,
            multiline=False,
        )

    def to_catalog(self, path: str) -> Catalog:
        """Ingest, rank, tag and load, skipping stages already completed in this work directory.

        The catalog needs only the credit count, so every stage after ingestion writes one row per
        movie. If several movies share a title and year, the one with the smallest ``tconst`` is loaded.

        An interrupted run resumes from the data it ingested. A completed run raises if the dumps have changed.
        """
        self._claim_work_folder(path)
        catalog = Catalog.create(self.spark, path, self.tagger.vocabulary)
        stages = {
            "ingest": self._ingest,
            "rank": self._rank,
            "tag": self._tag,
            "load": lambda: self._load(catalog),
        }
        for name, stage in stages.items():
            if self._has_finished(name):
                log.info("Skipping the finished stage %s", name)
                continue
            with scratch_scope(self.spark):
                stage()
            storage.create_marker(self.spark, self._path("_finished", name))
        return catalog

    @property
    def quarantine_path(self) -> str:
        return self._path("refused_lines.parquet")

    def _ingest(self) -> None:
        ingest_datasets(self.spark, self.dumps, self.work_folder)

    def _rank(self) -> None:
        dfs = (
            read_delimited(
                self.spark, dataset.path_in(self.work_folder), dataset.schema
            )
            for dataset in DATASETS
        )
        self._store(
            "ranked_movies", score_movies(*dfs, self.thresholds), _SCORED_SCHEMA
        )

    def _tag(self) -> None:
        ranked = self._stored("ranked_movies", _SCORED_SCHEMA)
        self._store(
            "tagged_movies",
            tag_ranked(ranked, self.tagger, self.answers, self.failures),
            _TAGGED_SCHEMA,
        )

    def _load(self, catalog: Catalog) -> None:
        catalog.load(
            TaggedBatch(
                self._stored("tagged_movies", _TAGGED_SCHEMA),
                self.quarantine_path,
                ["tconst"],
            )
        )

    def _store(self, name: str, df: DataFrame, schema: StructType) -> None:
        storage.build_overwrite_writer(
            df.select(schema.names), self._path(f"{name}.parquet")
        ).format("parquet").save()

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(f"{name}.parquet"))

    def _has_finished(self, stage: str) -> bool:
        return storage.exists(self.spark, self._path("_finished", stage))

    def _claim_work_folder(self, catalog_path: str) -> None:
        """Write or validate the run manifest. Raise on changed settings, or on changed dumps after a completed run."""
        settings = dict(
            asdict(self.thresholds),
            dumps=self.dumps,
            catalog=catalog_path,
            model=self.tagger.model.name,
        )
        signatures = [
            storage.get_file_signature(
                self.spark, storage.join_uri(self.dumps, dataset.dump)
            )
            for dataset in DATASETS
        ]
        manifest_path = self._path("_run.json")
        if not self._has_finished("ingest"):
            storage.write_json(
                self.spark, manifest_path, {"settings": settings, "dumps": signatures}
            )
            return
        manifest = storage.read_json(self.spark, manifest_path)
        if manifest["settings"] != settings:
            raise ValueError(
                f"{self.work_folder} belongs to a run with other settings; use a new work folder"
            )
        if manifest["dumps"] != signatures:
            if self._has_finished("load"):
                raise ValueError(
                    f"The dumps have changed since {self.work_folder} was filled; use a new work folder"
                )
            log.warning(
                "The dumps have changed; this run finishes with those that it ingested"
            )

    def _path(self, *parts: str) -> str:
        return storage.join_uri(self.work_folder, *parts)
