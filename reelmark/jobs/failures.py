"""Track failed model calls in a tagging run, and abort before an outage corrupts the catalog."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.sources.quarantine import write_quarantine
from reelmark.sources.schemas import DOUBLE, INT, LONG, MOVIE_KEY, STRING, build_schema

log = logging.getLogger(__name__)

FAILURE_LOG_SCHEMA = build_schema(
    title=STRING,
    release_year=INT,
    failed_call=INT,
    message=STRING,
    line_count=LONG,
    message_share=DOUBLE,
)


class TooManyFailuresError(RuntimeError):
    """Raised when model calls fail for more movies than the caller allows."""


@dataclass(frozen=True)
class FailurePolicy:
    """Abort a run whose failure rate exceeds ``max_share``, after appending its failures to ``log_folder``."""

    max_share: float = 1.0
    log_folder: str | None = None

    def enforce(
        self,
        attempts: DataFrame,
        total_movies: int | None = None,
        previous_failures: int = 0,
    ) -> int:
        """Log failures in the materialized ``attempts``, check the limit, and return the cumulative failure count.

        ``total_movies`` is the size of the whole run and defaults to the number of attempts.
        """
        num_attempted, num_failed = attempts.agg(
            F.count("*"), F.count("failed_call")
        ).first()
        total_movies = max(total_movies or num_attempted, 1)
        log.info(
            "Tagged %d and failed on %d of %d movies",
            num_attempted - num_failed,
            num_failed,
            total_movies,
        )
        if self.log_folder:
            write_quarantine(_failures(attempts, total_movies), self.log_folder)
        num_failed += previous_failures
        if num_failed / total_movies > self.max_share:
            raise TooManyFailuresError(
                f"{num_failed} of {total_movies} movies failed; the limit is {self.max_share:.1%}"
            )
        return num_failed


TOLERATE_ALL = FailurePolicy()


def read_failure_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return one row per failed movie: the failed call, its error, and the fraction of the run with that error."""
    return (
        spark.read.schema(FAILURE_LOG_SCHEMA)
        .parquet(log_dir)
        .select(FAILURE_LOG_SCHEMA.names)
    )


def _failures(attempts: DataFrame, total_movies: int) -> DataFrame:
    failures = attempts.filter(F.isnotnull("failed_call")).select(
        *MOVIE_KEY,
        "failed_call",
        F.col("error_message").alias("message"),
        F.col("ranked_rows").alias("line_count"),
    )
    error_rates = failures.groupBy("message").agg(
        (F.count("*") / total_movies).alias("message_share")
    )
    return lookup(
        failures, error_rates, "message", hot_keys=find_hot_keys(failures, "message")
    )
