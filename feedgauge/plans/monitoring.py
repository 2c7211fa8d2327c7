"""Anomaly checks that run after each bucket closes and write their alerts to the outbox."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators import notices, seasonal, series
from feedgauge.periods import QUARTER_HOUR, Buckets, as_utc
from feedgauge.plans.feed_history import read_history_buckets, update_history
from feedgauge.session import materialize
from feedgauge.sources.day_table import DayPartitionedTable
from feedgauge.sources.outbox import Outbox

FEED_SCOPE = "feed"


def check_feed(
    run_time: datetime, feed: DataFrame, outbox: Outbox, width: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Check the last closed bucket's users, views, likes and CTR, and store each alert once.

    Returns ``(metric, ts, value, prediction, low, high, deviation_pct, is_alert)`` for all four.
    """
    buckets = Buckets.closed_at(run_time, width=width)
    wide_df = series.aggregate_feed_buckets(feed, buckets)
    return _check_log_metrics(
        wide_df,
        series.FEED_METRICS,
        buckets,
        _get_run_date(run_time),
        outbox,
        FEED_SCOPE,
    )


def check_feed_from_history(
    run_time: datetime, feed: DataFrame, history: DayPartitionedTable, outbox: Outbox
) -> DataFrame:
    """Like ``check_feed``, but incremental, for logs too large to rescan on every run.

    Only buckets that have closed or gained rows since the last run are aggregated from the log.
    The rest come from ``history``.
    """
    buckets = Buckets.closed_at(run_time)
    update_history(feed, buckets, history)
    wide_df = read_history_buckets(history, buckets)
    return _check_log_metrics(
        wide_df,
        series.FEED_METRICS,
        buckets,
        _get_run_date(run_time),
        outbox,
        FEED_SCOPE,
    )


def check_messenger(
    run_time: datetime,
    messages: DataFrame,
    outbox: Outbox,
    width: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Like ``check_feed``, for the messenger's messages, senders and receivers."""
    buckets = Buckets.closed_at(run_time, width=width)
    wide_df = series.aggregate_messenger_buckets(messages, buckets)
    metrics = series.MESSENGER_METRICS
    return _check_log_metrics(
        wide_df, metrics, buckets, _get_run_date(run_time), outbox, "messenger"
    )


def check_segments(
    run_time: datetime,
    feed: DataFrame,
    outbox: Outbox,
    width: timedelta = QUARTER_HOUR,
    segment_cols: Sequence[str] = ("os", "source"),
) -> DataFrame:
    """Like ``check_feed``, within each segment. Series too short to model are omitted."""
    buckets = Buckets.closed_at(run_time, width=width)
    key_cols = [*segment_cols, "metric"]
    wide_df = series.aggregate_feed_buckets(feed, buckets, segment_cols)
    series_df = series.build_log_series(
        wide_df, series.FEED_METRICS, buckets, segment_cols
    )
    return seasonal.modelled(
        _check_series(
            series_df, key_cols, buckets, _get_run_date(run_time), outbox, "segment"
        )
    )


def check_readings(
    run_time: datetime,
    readings: DataFrame,
    outbox: Outbox,
    width: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Like ``check_feed``, for every metric in the raw readings that has had a positive value."""
    buckets = Buckets.closed_at(run_time, width=width)
    series_df = series.build_reading_series(readings, buckets)
    return _check_series(
        series_df, ["metric"], buckets, _get_run_date(run_time), outbox, "series"
    )


def store_alerts(
    alerts: DataFrame, key_cols: Sequence[str], scope: str, outbox: Outbox
) -> None:
    """Store alerts idempotently. Details are written first, so a notification always has them."""
    if not alerts.isEmpty():
        outbox.add_alert_details(notices.alert_details(alerts, scope, key_cols))
        outbox.add_unique(notices.build_alert_notifications(alerts, scope, key_cols))


def _get_run_date(run_time: datetime) -> date:
    return as_utc(run_time).date()


def _check_series(
    series_df: DataFrame,
    key_cols: Sequence[str],
    buckets: Buckets,
    run_date: date,
    outbox: Outbox,
    scope: str,
) -> DataFrame:
    forecast_df = seasonal.forecast_band(series_df, key_cols, buckets, run_date)
    chart = F.sort_array(F.collect_list(seasonal.chart_point(run_date))).alias("chart")
    results = materialize(
        seasonal.check_last_bucket(forecast_df, key_cols, buckets, chart).withColumn(
            "chart", F.when(F.col("is_alert"), F.col("chart"))
        )
    )
    store_alerts(results.filter("is_alert"), key_cols, scope, outbox)
    return results.drop("chart")


def _check_log_metrics(
    wide_df: DataFrame,
    metrics: Sequence[str],
    buckets: Buckets,
    run_date: date,
    outbox: Outbox,
    scope: str,
) -> DataFrame:
    """Check a log's fixed set of metrics, returning a row for each even if never positive."""
    wide_df = materialize(wide_df)
    series_df = series.build_log_series(wide_df, metrics, buckets)
    results = _check_series(series_df, ["metric"], buckets, run_date, outbox, scope)
    last_bucket = wide_df.filter(F.col("ts") == buckets.last).agg(
        F.lit(buckets.last).alias("ts"), *(F.max(name).alias(name) for name in metrics)
    )
    latest_values = series.unpivot_metrics(last_bucket, metrics).select(
        "metric", "ts", F.coalesce("value", series.empty_bucket_value()).alias("value")
    )
    return latest_values.join(results.drop("ts", "value"), "metric", "left").fillna(
        {"is_alert": False}
    )
