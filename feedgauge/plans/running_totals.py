"""Incrementally maintained tables, so that reports needn't rescan the full history.

Users and posts are partitioned by first-seen date. New users and active posts are mostly recent,
so each batch rewrites only a few partitions, however large the table has grown.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.ratios import ctr
from feedgauge.functions.times import utc_date
from feedgauge.operators import audience, sketches
from feedgauge.periods import Days
from feedgauge.sources.day_table import DayPartitionedTable
from feedgauge.sources.schemas import (
    BINARY,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)

FIRST_SEEN_SCHEMA = schema(
    user_id=LONG, source=STRING, first_time=TIMESTAMP, first_day=DATE
)
POST_TOTALS_SCHEMA = schema(
    post_id=LONG,
    first_time=TIMESTAMP,
    views=LONG,
    likes=LONG,
    ctr=DOUBLE,
    first_day=DATE,
)
USER_SKETCHES_SCHEMA = schema(day=DATE, log=STRING, sketch=BINARY)


def add_stored_counts(*count_cols: str) -> dict[str, Column]:
    """Return upsert merge expressions that add each count to its stored value, if any."""
    return {
        name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
        for name in count_cols
    }


def _merge_first_seen(matched: DataFrame) -> DataFrame:
    first_time = F.least("first_time", "stored.first_time")
    return matched.withColumns(
        {"first_time": first_time, "first_day": utc_date(first_time)}
    )


def first_seen_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the table of first-seen times per user and source."""
    return DayPartitionedTable(spark, path, FIRST_SEEN_SCHEMA, "first_day")


def upsert_first_seen(
    batch_df: DataFrame, table: DayPartitionedTable, load_id: str | None = None
) -> set[date]:
    """Insert a batch's new users, and update existing ones if it contains an earlier event.

    The upsert is idempotent and independent of batch order. Returns the day partitions that
    gained or lost a user, as ``DayPartitionedTable.upsert`` does.
    """
    first_seen_df = audience.first_seen(batch_df, "user_id", ["source"])
    return table.upsert(
        first_seen_df, ["user_id", "source"], _merge_first_seen, load_id
    )


def post_totals_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the table of each post's first-seen time, views, likes and CTR."""
    return DayPartitionedTable(spark, path, POST_TOTALS_SCHEMA, "first_day")


def upsert_post_totals(
    batch_df: DataFrame, load_id: str, table: DayPartitionedTable
) -> None:
    """Add a batch's actions to each post's totals, unless ``load_id`` was already applied."""

    def merge_totals(matched: DataFrame) -> DataFrame:
        totals = _merge_first_seen(matched).withColumns(
            add_stored_counts("views", "likes")
        )
        return totals.withColumn("ctr", ctr())

    table.upsert(audience.post_totals(batch_df), ["post_id"], merge_totals, load_id)


def user_sketch_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the table of active-user sketches, with one row per day and log."""
    return DayPartitionedTable(
        spark, path, USER_SKETCHES_SCHEMA, "day", small_days=True
    )


def store_user_sketches(
    days: Days, feed: DataFrame, messages: DataFrame, table: DayPartitionedTable
) -> None:
    """Rebuild the sketches for ``days`` and overwrite those partitions."""
    table.replace_days(sketches.build_daily_sketches(feed, messages, days), days)


def estimate_weekly_users(days: Days, table: DayPartitionedTable) -> DataFrame:
    """Estimate trailing seven-day active users for each day, using only the stored sketches."""
    return sketches.estimate_rolling_users(
        table.read(days.with_earlier(6)), days, window_days=7
    )
