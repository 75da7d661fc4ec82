"""Streaming catalog ingestion: tag incoming movies and load tagged files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmark.functions.ratings import DEFAULT_THRESHOLDS, TopRatedThresholds
from reelmark.jobs.catalog import Catalog, TaggedBatch
from reelmark.jobs.failures import TOLERATE_ALL, FailurePolicy
from reelmark.jobs.tag import tag_ranked
from reelmark.operators.catalog import exclude_existing_movies
from reelmark.operators.catalog_reports import with_catalog_key
from reelmark.operators.joins import filter_by_batch_keys
from reelmark.operators.ranking import get_top_rated
from reelmark.operators.tagging import Tagger
from reelmark.sources import storage
from reelmark.sources.json_lines import write_json_lines
from reelmark.sources.schemas import INT, MOVIE_KEY, STRING, build_schema
from reelmark.sources.scratch import materialize
from reelmark.streaming.runner import StreamConfig

NEWLY_TAGGED = build_schema(
    tconst=STRING, title=STRING, release_year=INT, summary=STRING
)


def load_catalog_stream(
    lines: DataFrame, catalog: Catalog, quarantine_path: str, config: StreamConfig
) -> StreamingQuery:
    """Load each micro-batch of JSON lines into the catalog.

    Replays are idempotent because movies already in the catalog are not inserted again.
    Rejected lines are written to ``quarantine_path``, one partition per batch.
    """

    def load_batch(batch_df: DataFrame, batch_label: str) -> None:
        catalog.load(TaggedBatch.parse(batch_df, quarantine_path, batch_label))

    return config.for_each_batch(lines, load_batch)


def tag_new_movies(
    titles: DataFrame,
    ratings: DataFrame,
    catalog: DataFrame,
    tagger: Tagger,
    output_path: str,
    config: StreamConfig,
    thresholds: TopRatedThresholds = DEFAULT_THRESHOLDS,
    failure_policy: FailurePolicy = TOLERATE_ALL,
) -> StreamingQuery:
    """Tag incoming top-rated titles that are not in the catalog, writing one JSON Lines directory per batch.

    On restart, batches with complete output are skipped without calling the model. A batch that exceeds
    the failure limit stops the stream before it is written and is retried on the next start.
    """

    def tag_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_dir = storage.join_uri(output_path, batch_label)
        if storage.exists(
            batch_df.sparkSession, storage.join_uri(batch_dir, storage.FINISHED_MARKER)
        ):
            return
        top_rated = materialize(
            with_catalog_key(
                get_top_rated(
                    batch_df,
                    filter_by_batch_keys(ratings, batch_df, ["tconst"]),
                    thresholds,
                )
            )
        )
        new_movies = exclude_existing_movies(
            top_rated, filter_by_batch_keys(catalog, top_rated, MOVIE_KEY)
        ).select("tconst", *MOVIE_KEY)
        tagged = tag_ranked(
            materialize(new_movies.toDF("tconst", "primary_title", "start_year")),
            tagger,
            failures=failure_policy,
        )
        write_json_lines(tagged.drop("failed").toDF(*NEWLY_TAGGED.names), batch_dir)

    return config.for_each_batch(titles, tag_batch, store=True)
