"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole intervals of length ``seconds`` between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_hour_start(timestamp: ColumnOrName) -> Column:
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week as a date."""
    return F.trunc(
        F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int")),
        "week",
    )


def gap_exceeds(seconds: int, earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Check whether ``later`` is more than ``seconds`` after ``earlier``, with microsecond precision."""
    return F.unix_micros(later) - F.unix_micros(earlier) > seconds * MICROS_PER_SECOND
