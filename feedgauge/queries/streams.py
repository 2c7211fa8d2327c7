"""Queries that run each streaming job until it has processed the entire snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.periods import start_of_day
from feedgauge.plans.feed_history import feed_history_table
from feedgauge.plans.segment_summary import summary_table
from feedgauge.queries.snapshot import CLOSED_BUCKETS, RANKING_TEST, TODAY, Snapshot
from feedgauge.queries.storage import copy_stored_outbox
from feedgauge.session import new_scratch_path
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.parquet import read_table
from feedgauge.streaming import alerts, buckets, daily, experiment, intake
from feedgauge.streaming.runner import await_query


def _read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).stream("feed_actions")


def _read_log_streams(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _read_feed_stream(spark, folder), Snapshot(spark, folder).stream(
        "message_actions"
    )


def stream_feed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed metrics per 15-minute bucket, including late-arriving rows."""
    history = feed_history_table(spark, new_scratch_path(spark, "feed-history"))
    await_query(buckets.start_feed_metrics(_read_feed_stream(spark, folder), history))
    return history.read().drop("day")


def stream_closed_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed metrics per closed 15-minute bucket, excluding late-arriving rows."""
    path = new_scratch_path(spark, "closed-buckets")
    await_query(buckets.start_closed_buckets(_read_feed_stream(spark, folder), path))
    return read_table(spark, path, buckets.CLOSED_BUCKETS_SCHEMA)


def stream_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomaly alerts raised as today's 15-minute buckets closed."""
    history = feed_history_table(spark, new_scratch_path(spark, "feed-history"))
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    feed = _read_feed_stream(spark, folder)
    start = CLOSED_BUCKETS.start
    await_query(
        alerts.start_feed_alerts(
            feed, start_of_day(TODAY), history, outbox, history_start=start
        )
    )
    return outbox.alert_details().select("metric", "ts", "value", "prediction")


def stream_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate metric readings to one value per series and 15-minute bucket."""
    history = buckets.reading_history_table(
        spark, new_scratch_path(spark, "reading-history")
    )
    readings = Snapshot(spark, folder).stream("metric_readings")
    await_query(buckets.start_reading_history(readings, history))
    return history.read().drop("day")


def stream_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment summary for every day, including the current partial day."""
    table = summary_table(spark, new_scratch_path(spark, "segment-summary"))
    await_query(daily.start_segment_summary(*_read_log_streams(spark, folder), table))
    return table.read()


def stream_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count new users per day and source over the full history."""
    table = daily.new_users_table(spark, new_scratch_path(spark, "new-users"))
    await_query(daily.start_new_users(_read_feed_stream(spark, folder), table))
    return table.read()


def stream_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Return active users, users by action and actions per user for each day."""
    table = daily.engagement_table(spark, new_scratch_path(spark, "engagement"))
    await_query(daily.start_engagement(*_read_log_streams(spark, folder), table))
    return table.read()


def stream_experiment_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user count and CTR of each experiment group."""
    path = new_scratch_path(spark, "experiment")
    await_query(
        experiment.start_experiment_ctr(
            _read_feed_stream(spark, folder), RANKING_TEST, path
        )
    )
    return experiment.read_arm_totals(spark, path)


def stream_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Stream requests into the outbox and return its contents, flagging added rows with ``is_new``."""
    snapshot = Snapshot(spark, folder)
    outbox = copy_stored_outbox(snapshot)
    await_query(intake.start_outbox(snapshot.stream("notice_queue"), outbox))
    existing_keys = snapshot.table("stored_outbox").select(
        "notice_key", F.lit(False).alias("is_new")
    )
    flagged_df = existing_keys.join(outbox.notices(), "notice_key", "right")
    return flagged_df.fillna({"is_new": True})
