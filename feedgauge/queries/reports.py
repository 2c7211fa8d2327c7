"""Queries for the daily report and its underlying metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import audience, kpis, retention
from feedgauge.periods import DAY, Days
from feedgauge.plans import running_totals
from feedgauge.plans.daily_report import store_daily_report
from feedgauge.queries.snapshot import (
    COMPLETE_DAYS,
    LAST_WEEK,
    TODAY,
    YESTERDAY,
    Snapshot,
)
from feedgauge.session import new_scratch_path
from feedgauge.sources.outbox import Outbox

FULL_WINDOW_DAYS = Days(COMPLETE_DAYS.first + 6 * DAY, COMPLETE_DAYS.last)


def daily_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report message and chart data to the outbox and return yesterday's nine KPIs."""
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    return store_daily_report(TODAY, *Snapshot(spark, folder).logs, outbox)


def user_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count last week's views, likes and messages per user and day."""
    return audience.user_activity(*Snapshot(spark, folder).logs, LAST_WEEK)


def new_users_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count last week's new users per day and source."""
    return audience.new_users(Snapshot(spark, folder).feed, LAST_WEEK)


def new_posts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count last week's new posts per day."""
    return audience.new_posts(Snapshot(spark, folder).feed, LAST_WEEK)


def daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Return active users, users by action and actions per user for each day of last week."""
    return audience.engagement(user_day_activity(spark, folder))


def report_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for the report's four charts."""
    return kpis.chart_series(*Snapshot(spark, folder).logs, LAST_WEEK)


def report_message(spark: SparkSession, folder: str) -> DataFrame:
    """Format yesterday's KPIs as the report message text."""
    kpis_df = kpis.daily_kpis(*Snapshot(spark, folder).logs, YESTERDAY)
    return kpis.format_report(kpis_df, YESTERDAY.last)


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine KPIs and their day-over-day changes for every complete day."""
    return kpis.daily_kpis(*Snapshot(spark, folder).logs, COMPLETE_DAYS)


def segment_kpi_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return last week's feed KPIs and their day-over-day changes by gender, OS and age."""
    return kpis.segment_kpis(Snapshot(spark, folder).feed, LAST_WEEK)


def new_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return day-N retention for each cohort of new users, by first active day and source."""
    return retention.cohort_retention(Snapshot(spark, folder).feed, COMPLETE_DAYS)


def weekly_audience_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returned and lapsed users for each complete week."""
    return retention.weekly_growth_accounting(
        *Snapshot(spark, folder).logs, COMPLETE_DAYS
    )


def approx_weekly_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rolling seven-day active users from stored daily sketches."""
    sketch_table = running_totals.user_sketch_table(
        spark, new_scratch_path(spark, "user-sketches")
    )
    running_totals.store_user_sketches(
        COMPLETE_DAYS, *Snapshot(spark, folder).logs, sketch_table
    )
    return running_totals.estimate_weekly_users(FULL_WINDOW_DAYS, sketch_table)
