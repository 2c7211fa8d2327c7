"""Daily metrics for new users, new posts and active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.events import count_likes, count_views
from feedgauge.functions.times import utc_date
from feedgauge.operators.logs import (
    MESSAGES,
    union_logs,
    filter_time_range,
    filter_known_users,
)
from feedgauge.periods import Days

# Maps each action to the column that counts the users who performed it.
USERS_BY_ACTION = {
    "views": "users_view",
    "likes": "users_like",
    "messages": "users_send_message",
}


def first_seen(feed: DataFrame, id_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``first_time`` and ``first_day`` of each non-null id, per ``by`` group."""
    return (
        feed.filter(F.col(id_col).isNotNull())
        .groupBy(id_col, *by)
        .agg(F.min("time").alias("first_time"))
        .withColumn("first_day", utc_date("first_time"))
    )


def count_by_first_day(
    first_seen_df: DataFrame, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``first_seen`` rows per ``day`` into a column named ``count_col``."""
    return first_seen_df.groupBy(F.col("first_day").alias("day"), *by).agg(
        F.count("*").alias(count_col)
    )


def _filter_first_seen_in_range(
    feed: DataFrame,
    first_seen_df: DataFrame | None,
    days: Days,
    id_col: str,
    by: Sequence[str],
) -> DataFrame:
    if first_seen_df is None:
        # Later rows can be skipped, but earlier ones can't: returning users would look new.
        first_seen_df = first_seen(feed.filter(F.col("time") < days.end), id_col, by)
    return first_seen_df.filter(F.col("first_day").between(days.first, days.last))


def new_users(
    feed: DataFrame, days: Days, first_seen_df: DataFrame | None = None
) -> DataFrame:
    """Count new ``users`` per day and source. A user seen under two sources is new under each.

    Scans the full feed history unless a stored first-seen table is passed as ``first_seen_df``.
    """
    new_users_df = _filter_first_seen_in_range(
        feed, first_seen_df, days, "user_id", ["source"]
    )
    return count_by_first_day(new_users_df, "users", ["source"])


def new_posts(
    feed: DataFrame, days: Days, first_seen_df: DataFrame | None = None
) -> DataFrame:
    """Count new ``posts`` per day, dating each post by its first feed action.

    Scans the full feed history unless a stored post totals table is passed as ``first_seen_df``.
    """
    return count_by_first_day(
        _filter_first_seen_in_range(feed, first_seen_df, days, "post_id", []), "posts"
    )


def user_activity(feed: DataFrame, messages: DataFrame, days: Days) -> DataFrame:
    """Count views, likes and sent messages per day for each user active in either log.

    Aggregating the union of the logs gives their full outer join in a single shuffle.
    """
    events = filter_known_users(
        union_logs(filter_time_range(feed, days), filter_time_range(messages, days))
    )
    return events.groupBy(utc_date("time").alias("day"), "user_id").agg(
        count_views(),
        count_likes(),
        F.count_if(F.col("log") == MESSAGES).alias("messages"),
    )


def per_user_rates() -> dict[str, Column]:
    """Return expressions for daily views, likes and messages per user active in either log."""
    return {
        f"{action}_per_user": F.try_divide(action, "active_users")
        for action in USERS_BY_ACTION
    }


def engagement(activity: DataFrame) -> DataFrame:
    """Aggregate ``user_activity`` into daily active users, users by action and actions per user."""
    totals = activity.groupBy("day").agg(
        F.count("*").alias("active_users"),
        *(
            F.count_if(F.col(action) > 0).alias(users_col)
            for action, users_col in USERS_BY_ACTION.items()
        ),
        *(F.sum(action).alias(action) for action in USERS_BY_ACTION),
    )
    return totals.withColumns(per_user_rates()).drop(*USERS_BY_ACTION)


def post_totals(feed: DataFrame) -> DataFrame:
    """Return ``first_time``, views and likes per non-null post id, including anonymous events."""
    return (
        feed.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.min("time").alias("first_time"), count_views(), count_likes())
    )
