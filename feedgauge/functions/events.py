"""Expressions that classify log events by action type and arrival time."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.times import bucket_start, day_start, shift_timestamp, utc_date
from feedgauge.periods import DAY, QUARTER_HOUR

# Feed action types. Matching is exact, so any other spelling is neither a view nor a like.
VIEW = "view"
LIKE = "like"

# The nightly load starts at 05:00 UTC. Live buckets allow five minutes for late-arriving rows.
NIGHTLY_LOAD_AT = timedelta(hours=5)
BUCKET_GRACE_PERIOD = timedelta(minutes=5)


def is_view() -> Column:
    """Return true for view events."""
    return F.col("action") == VIEW


def is_like() -> Column:
    """Return true for like events."""
    return F.col("action") == LIKE


def count_views() -> Column:
    """Count view events, aliased as ``views``."""
    return F.count_if(is_view()).alias("views")


def count_likes() -> Column:
    """Count like events, aliased as ``likes``."""
    return F.count_if(is_like()).alias("likes")


def missed_nightly_load() -> Column:
    """Return true for rows loaded at or after the nightly cutoff for their event date."""
    return F.col("loaded_at") >= shift_timestamp(
        day_start(utc_date("time")), DAY + NIGHTLY_LOAD_AT
    )


def arrived_on_time(
    width: timedelta = QUARTER_HOUR, grace_period: timedelta = BUCKET_GRACE_PERIOD
) -> Column:
    """Return true for rows loaded before their bucket's grace period expired.

    Rows whose event time is later than their load time (clock skew) are not considered on time.
    """
    deadline = shift_timestamp(bucket_start("time", width), width + grace_period)
    return (F.col("time") <= F.col("loaded_at")) & (F.col("loaded_at") < deadline)
