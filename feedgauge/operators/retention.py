"""Cohort retention and weekly growth accounting.

The logs are first deduplicated to one row per user and period, so the size of a per-user window
partition is bounded by the date range, however many events the user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_date
from feedgauge.operators.logs import union_logs, filter_known_users
from feedgauge.periods import DAY, Days, start_of_day


def cohort_retention(feed: DataFrame, days: Days) -> DataFrame:
    """Count the ``users`` in each (first day, source) cohort active in the feed ``days_later``.

    ``share`` is the retention rate. As in the daily report, a user is counted separately for each
    source. Both cohort dates and activity dates are limited to ``days``. A cohort has a row for
    every day from its first day onward, even if no users were retained.
    """
    visits = (
        filter_known_users(feed.filter(F.col("time") < days.end))
        .select("user_id", "source", utc_date("time").alias("day"))
        .distinct()
        .withColumn(
            "first_day", F.min("day").over(Window.partitionBy("user_id", "source"))
        )
    )
    cohorts = (
        visits.filter(F.col("first_day") >= days.first)
        .groupBy(
            "first_day", "source", F.datediff("day", "first_day").alias("days_later")
        )
        .count()
        .groupBy("first_day", "source")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("days_later", "count"))).alias(
                "present"
            )
        )
    )
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.datediff(F.lit(days.last), "first_day"))
    )
    users = F.coalesce(F.try_element_at("present", "days_later"), F.lit(0))
    # Every user is active on day 0, so that day's count is the cohort size.
    retention_rate = users / F.col("present")[0]
    return cohorts.withColumn("days_later", day_offsets).select(
        "first_day",
        "source",
        "days_later",
        users.alias("users"),
        retention_rate.alias("share"),
    )


def weekly_growth_accounting(
    feed: DataFrame, messages: DataFrame, days: Days
) -> DataFrame:
    """Count users of both logs by status for each complete Monday-start ``week`` in ``days``.

    Active users are ``new``, ``retained`` from the previous week, or ``returned`` after a period
    of inactivity. ``lapsed`` users were active in the previous week but not in this one.
    """
    end_date = days.last + DAY
    cutoff_date = end_date - end_date.weekday() * DAY
    week = F.col("week")
    user_window = Window.partitionBy("user_id").orderBy("week")
    gap_days = F.datediff(week, F.lag(week).over(user_window))
    status = (
        F.when(gap_days == 7, "retained")
        .when(gap_days > 7, "returned")
        .otherwise("new")
    )
    active_next_week = F.lead(week).over(user_window).eqNullSafe(F.date_add(week, 7))
    by_week = F.create_map(
        week, status, F.date_add(week, 7), F.when(~active_next_week, "lapsed")
    )
    statuses = (
        filter_known_users(
            union_logs(feed, messages).filter(F.col("time") < start_of_day(cutoff_date))
        )
        .select("user_id", F.trunc(utc_date("time"), "week").alias("week"))
        .distinct()
        .select(by_week.alias("by_week"))
        .select(F.explode("by_week").alias("week", "status"))
    )
    counts = (
        F.count_if(F.col("status") == name).alias(name)
        for name in ("new", "retained", "returned", "lapsed")
    )
    return (
        statuses.filter((week >= days.first) & (week < cutoff_date))
        .groupBy(week)
        .agg(*counts)
    )
