"""Streaming jobs that maintain time series in 15-minute buckets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions import events
from feedgauge.functions.ratios import ctr_percent
from feedgauge.functions.times import bucket_start, shift_timestamp
from feedgauge.operators.logs import filter_known_users
from feedgauge.operators.series import bucket_readings
from feedgauge.periods import QUARTER_HOUR
from feedgauge.plans.feed_history import with_day
from feedgauge.plans.running_totals import add_stored_counts
from feedgauge.sources.append_table import AppendTable
from feedgauge.sources.day_table import DayPartitionedTable
from feedgauge.sources.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from feedgauge.streaming import runner
from feedgauge.streaming.distinct import RunningCounts

CLOSED_BUCKETS_SCHEMA = schema(
    ts=TIMESTAMP, users=LONG, views=LONG, likes=LONG, ctr=DOUBLE
)
READING_HISTORY_SCHEMA = schema(day=DATE, metric=STRING, ts=TIMESTAMP, value=DOUBLE)


def start_feed_metrics(
    feed_df: DataFrame,
    history_table: DayPartitionedTable,
    trigger_interval: timedelta | None = None,
    bucket_width: timedelta = QUARTER_HOUR,
) -> StreamingQuery:
    """Upsert each bucket's exact users, views, likes and CTR into a feed history table.

    Late rows update their bucket no matter how late they arrive, so state is never evicted. Use
    ``start_closed_buckets`` when bounded state matters more.
    """
    running_counts = RunningCounts(
        "ts",
        rows={"views": events.is_view(), "likes": events.is_like()},
        users={"users": F.lit(True)},
    )

    def merge_counts(matched_df: DataFrame) -> DataFrame:
        return matched_df.withColumns(
            {**add_stored_counts("users"), "ctr": ctr_percent()}
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        history_table.upsert(
            with_day(running_counts.changes(batch_df)),
            ["day", "ts"],
            merge_counts,
            load_id,
        )

    state_df = running_counts.track(
        feed_df.withColumn("ts", bucket_start("time", bucket_width))
    )
    return runner.start_aggregate_sink(
        state_df,
        "update",
        write_batch,
        "feed-metrics",
        history_table.path,
        trigger_interval,
    )


def filter_on_time_rows(
    feed_df: DataFrame, bucket_width: timedelta, grace_period: timedelta
) -> DataFrame:
    """Return the rows that have a known user and arrived on time.

    Lateness is based on ``loaded_at``, so device clock skew can't close buckets early, and the
    result is independent of batch boundaries as long as rows are read in ingestion order.
    ``runner.await_query`` raises an error if out-of-order input causes any of them to be dropped.
    """
    on_time_df = filter_known_users(feed_df).filter(
        events.arrived_on_time(bucket_width, grace_period)
    )
    events_df = on_time_df.select("time", "user_id", "action")
    return runner.observe_expected_rows(
        events_df, shift_timestamp(bucket_start("time", bucket_width), bucket_width)
    )


def aggregate_closed_buckets(
    df: DataFrame, bucket_width: timedelta, grace_period: timedelta
) -> DataFrame:
    """Emit each bucket's metrics once, when event time passes its end by ``grace_period``.

    Aggregating per user first keeps ``users`` exact with small state rows, all of which are evicted
    when the bucket closes. Rows should arrive in ingestion order.
    """
    window_duration, watermark_delay = (
        f"{duration.total_seconds():.0f} seconds"
        for duration in (bucket_width, grace_period)
    )
    return (
        df.withWatermark("time", watermark_delay)
        .groupBy(F.window("time", window_duration), "user_id")
        .agg(events.count_views(), events.count_likes())
        .groupBy("window")
        .agg(
            F.count("user_id").alias("users"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
        .withColumns({"ts": F.col("window.start"), "ctr": ctr_percent()})
        .select(*CLOSED_BUCKETS_SCHEMA.names)
    )


def start_closed_buckets(
    feed_df: DataFrame,
    path: str,
    trigger_interval: timedelta | None = None,
    bucket_width: timedelta = QUARTER_HOUR,
    grace_period: timedelta = events.BUCKET_GRACE_PERIOD,
) -> StreamingQuery:
    """Append each closed bucket of on-time rows to the Parquet table at ``path`` exactly once."""
    closed_df = aggregate_closed_buckets(
        filter_on_time_rows(feed_df, bucket_width, grace_period),
        bucket_width,
        grace_period,
    )
    writer = closed_df.writeStream.format("parquet").option("path", path)
    return runner.start(
        feed_df.sparkSession, writer, "closed-buckets", path, trigger_interval
    )


def reading_history_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table that keeps the maximum value per series and bucket."""
    return AppendTable(spark, path, READING_HISTORY_SCHEMA, {"value": "max"})


def start_reading_history(
    readings_df: DataFrame,
    history_table: AppendTable,
    trigger_interval: timedelta | None = None,
    bucket_width: timedelta = QUARTER_HOUR,
) -> StreamingQuery:
    """Maintain the maximum finite reading per series and bucket, with no limit on lateness."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        history_table.append(with_day(bucket_readings(batch_df, bucket_width)), load_id)

    return runner.start_batch_sink(
        readings_df,
        write_batch,
        "reading-history",
        history_table.path,
        trigger_interval,
    )
