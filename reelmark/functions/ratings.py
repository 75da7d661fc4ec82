"""Top-rated movie thresholds and the vote-weighted rating formula."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.functions.columns import ColumnOrName, to_column


@dataclass(frozen=True)
class TopRatedThresholds:
    """Criteria for a top-rated title: a title type and exclusive lower bounds on rating and vote count."""

    min_rating: float = 7.0
    min_votes: int = 10_000
    title_type: str = "movie"

    def has_type(self) -> Column:
        return F.col("title_type") == self.title_type

    def are_exceeded(self) -> Column:
        return (F.col("average_rating") > self.min_rating) & (
            F.col("num_votes") > self.min_votes
        )

    def weighted_rating(self, prior_mean: ColumnOrName) -> Column:
        """Return the Bayesian average rating, giving the prior mean a weight of ``min_votes`` votes."""
        votes = F.col("num_votes").cast("double")
        return (
            votes * F.col("average_rating") + self.min_votes * to_column(prior_mean)
        ) / (votes + self.min_votes)


DEFAULT_THRESHOLDS = TopRatedThresholds()
