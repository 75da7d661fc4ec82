"""Process the rating change feed, which may contain late, duplicate or out-of-order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.ratings import DEFAULT_THRESHOLDS
from reelmark.functions.time import time_bucket, utc_week_start
from reelmark.operators.joins import filter_by_batch_keys
from reelmark.operators.ordering import last_per_key, top_n_per_key

VERSION_COLUMNS = ("changed_at", "update_id")
HISTORY_BUCKET_SECONDS = 300


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each title by event time, regardless of arrival order."""
    rating_updates = updates.select(
        "tconst", "average_rating", "num_votes", "withdrawn", *VERSION_COLUMNS
    )
    return last_per_key(rating_updates, ["tconst"], VERSION_COLUMNS)


def drop_stale_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each title's latest update, unless the stored ``changed_at`` and ``update_id`` are at least as new."""
    previously_updated = filter_by_batch_keys(
        stored.filter(F.isnotnull("changed_at")), updates, ["tconst"]
    )
    stored_versions = previously_updated.select(
        "tconst", F.struct(*VERSION_COLUMNS).alias("stored")
    )
    joined = get_latest_updates(updates).join(stored_versions, "tconst", "left")
    return joined.filter(
        F.isnull("stored") | (F.struct(*VERSION_COLUMNS) > F.col("stored"))
    ).drop("stored")


def apply_updates(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates and delete withdrawn ratings. All updates must be newer than ``ratings``."""
    latest = get_latest_updates(updates)
    upserts = latest.filter(~F.col("withdrawn")).select(ratings.columns)
    return ratings.join(latest, "tconst", "left_anti").unionByName(upserts)


def build_rating_periods(
    updates: DataFrame, bucket_seconds: int = HISTORY_BUCKET_SECONDS
) -> DataFrame:
    """Build each title's rating history (SCD type 2), with ``valid_from``, ``valid_to`` and an update count.

    To avoid a window over all of a title's updates, periods are first built within short time buckets.
    Only the first and last period of each bucket are then merged across the title, so the window size
    is bounded by the time span of the history, regardless of the number of updates.
    """
    rating = F.when(~F.col("withdrawn"), F.col("average_rating"))
    initial_periods = (
        updates.groupBy("tconst", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(rating, "update_id").alias("average_rating"))
        .withColumns(
            {
                "valid_to": F.lit(None).cast("timestamp"),
                "updates": F.lit(1),
                "scope": time_bucket("valid_from", bucket_seconds),
            }
        )
    )
    is_interior_period = (F.col("period") > 1) & F.isnotnull("valid_to")
    periods = _merge_adjacent_periods(initial_periods).withColumn(
        "scope", F.when(is_interior_period, F.col("scope"))
    )
    return _merge_adjacent_periods(periods).select(
        "tconst", "valid_from", "valid_to", "average_rating", "updates"
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge each open-ended period with the consecutive periods of the same rating, per title and ``scope``."""
    window = Window.partitionBy("tconst", "scope").orderBy("valid_from")
    is_previous_open = F.lag(F.isnull("valid_to"), default=False).over(window)
    is_continuation = is_previous_open & F.lag("average_rating").over(
        window
    ).eqNullSafe(F.col("average_rating"))
    return (
        periods.withColumn("starts_period", ~is_continuation)
        .withColumn(
            "period",
            F.count_if("starts_period").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("tconst", "scope", "period", "average_rating")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("updates").alias("updates"),
        )
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(window))
        )
    )


def rank_weekly_vote_gains(
    titles: DataFrame, ratings: DataFrame, updates: DataFrame, count: int = 20
) -> DataFrame:
    """Return the movies that gained the most votes in each week.

    Updates are deduplicated to one per movie and week before any window function is applied.
    """
    vote_updates = updates.filter(
        ~F.col("withdrawn") & F.isnotnull("num_votes")
    ).select(
        "tconst",
        utc_week_start("changed_at").alias("week_start"),
        F.col("num_votes").alias("closing_votes"),
        *VERSION_COLUMNS,
    )
    previous_votes = F.lag("closing_votes").over(
        Window.partitionBy("tconst").orderBy("week_start")
    )
    gains = (
        last_per_key(vote_updates, ["tconst", "week_start"], VERSION_COLUMNS)
        .join(titles.filter(DEFAULT_THRESHOLDS.has_type()), "tconst", "left_semi")
        .join(ratings.select("tconst", "num_votes"), "tconst", "left")
        .withColumn(
            "votes_gained",
            F.col("closing_votes") - F.coalesce(previous_votes, "num_votes", F.lit(0)),
        )
        .filter(F.col("votes_gained") > 0)
    )
    return top_n_per_key(
        gains, ["week_start"], [F.desc("votes_gained"), "tconst"], count, "trend_rank"
    ).select("week_start", "trend_rank", "tconst", "closing_votes", "votes_gained")
