"""Queries for the daily segment summary, its intermediate aggregates and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import segments
from feedgauge.operators.logs import filter_time_range
from feedgauge.periods import Days
from feedgauge.plans import segment_summary as job
from feedgauge.queries.snapshot import COMPLETE_DAYS, TODAY, YESTERDAY, Snapshot
from feedgauge.session import new_scratch_path
from feedgauge.sources.day_table import DayPartitionedTable

RELOADED_DAYS = Days.before(TODAY, 3)


def _create_empty_summary_table(spark: SparkSession) -> DayPartitionedTable:
    return job.summary_table(spark, new_scratch_path(spark, "segment-summary"))


def _copy_stored_summary(snapshot: Snapshot) -> DayPartitionedTable:
    table = _create_empty_summary_table(snapshot.spark)
    table.append(snapshot.table("stored_summary"))
    return table


def daily_user_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Count yesterday's likes and views per user and segment."""
    return segments.user_feed_days(
        filter_time_range(Snapshot(spark, folder).feed, YESTERDAY)
    )


def daily_user_messaging(spark: SparkSession, folder: str) -> DataFrame:
    """Count yesterday's messages and distinct contacts, inbound and outbound, for each sender."""
    messages = filter_time_range(Snapshot(spark, folder).messages, YESTERDAY)
    return segments.user_message_days(segments.conversations(messages))


def messaging_degrees_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered messages and distinct contacts per user and day, including receive-only users."""
    delivered_df = Snapshot(spark, folder).messages.dropna(subset="receiver_id")
    return segments.user_message_days(
        segments.conversations(delivered_df), keep_receivers=True
    )


def daily_segment_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first nightly load and return the summary table."""
    return job.load_yesterday(
        TODAY, *Snapshot(spark, folder).logs, _create_empty_summary_table(spark)
    )


def segment_summary_with_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return yesterday's summary, including messages received by feed users who sent none."""
    feed, messages = (
        filter_time_range(log, YESTERDAY) for log in Snapshot(spark, folder).logs
    )
    return segments.segment_summary(feed, messages, keep_receivers=True)


def segment_summary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all complete days in one resumable run and return the summary table."""
    return job.load_missing_days(
        COMPLETE_DAYS, *Snapshot(spark, folder).logs, _create_empty_summary_table(spark)
    )


def segment_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the stored summary with the last three days reloaded."""
    snapshot = Snapshot(spark, folder)
    return job.load_days(RELOADED_DAYS, *snapshot.logs, _copy_stored_summary(snapshot))


def segment_summary_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the stored summary with its missing days backfilled."""
    snapshot = Snapshot(spark, folder)
    return job.load_missing_days(
        COMPLETE_DAYS, *snapshot.logs, _copy_stored_summary(snapshot)
    )


def segment_summary_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stored summary by day and segment, reporting each key's original row count."""
    return job.repair_copies(
        Snapshot(spark, folder).table("stored_summary"),
        _create_empty_summary_table(spark),
    )


def segment_summary_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complete day's summary deltas from rows that arrived after its nightly load."""
    feed, messages = (
        filter_time_range(log, COMPLETE_DAYS) for log in Snapshot(spark, folder).logs
    )
    return segments.late_additions(feed, messages)
