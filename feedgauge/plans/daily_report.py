"""The daily report: yesterday's KPIs as one chat message, with a week of chart data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators import kpis
from feedgauge.periods import Days, start_of_day
from feedgauge.session import materialize
from feedgauge.sources.outbox import Outbox

CHART_DAYS = 7
REPORT_CHANNEL = "reports"


def store_daily_report(
    run_date: date,
    feed: DataFrame,
    messages: DataFrame,
    outbox: Outbox,
    user_first_seen: DataFrame | None = None,
    post_first_seen: DataFrame | None = None,
    channel: str = REPORT_CHANNEL,
) -> DataFrame:
    """Write the report for the day before ``run_date``, unless it exists, and return its KPIs.

    The logs are read only for the chart data; the KPIs come from its last two days. Pass the
    first-seen and post totals tables to avoid scanning the feed's older history. The message is
    written last, so it never exists without its charts.
    """
    yesterday = Days.before(run_date)
    week = Days.before(run_date, CHART_DAYS)
    charts = materialize(
        kpis.chart_series(feed, messages, week, user_first_seen, post_first_seen)
    )
    changes = kpis.kpi_changes(charts, yesterday)
    notice_key = f"report:{yesterday.last}"
    if not outbox.holds(notice_key):
        dated_charts = charts.withColumn("report_date", F.lit(yesterday.last))
        outbox.report_charts.replace_days(dated_charts, yesterday)
        outbox.add_unique(
            kpis.format_report(changes, yesterday.last).select(
                F.lit(notice_key).alias("notice_key"),
                F.lit(channel).alias("channel"),
                F.lit(start_of_day(run_date)).alias("ts"),
                "text",
            )
        )
    return changes
