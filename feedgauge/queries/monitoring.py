"""Queries for 15-minute metric series, seasonal models and anomaly alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import slot_label, utc_date
from feedgauge.operators import attribution, quality, replay, seasonal, series, sketches
from feedgauge.operators.logs import filter_time_range
from feedgauge.periods import Buckets, start_of_day
from feedgauge.plans import alert_review, feed_history, monitoring
from feedgauge.queries.snapshot import (
    CLOSED_BUCKETS,
    RUN_TIME,
    TODAY,
    YESTERDAY,
    Snapshot,
)
from feedgauge.session import new_scratch_path
from feedgauge.sources.outbox import Outbox

BY_METRIC = ("metric",)


def _create_empty_outbox(spark: SparkSession) -> Outbox:
    return Outbox(spark, new_scratch_path(spark, "outbox"))


def feed_metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed users, views, likes and CTR per closed 15-minute bucket for the last 30 days."""
    wide_df = series.aggregate_feed_buckets(
        Snapshot(spark, folder).feed, CLOSED_BUCKETS
    )
    date_col = utc_date("ts").alias("date")
    slot_col = slot_label("ts").alias("hm")
    return wide_df.select("ts", date_col, slot_col, *series.FEED_METRICS)


def approx_bucket_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed action count and approximate distinct users per closed bucket."""
    return sketches.estimate_bucket_users(Snapshot(spark, folder).feed, CLOSED_BUCKETS)


def feed_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each feed metric's latest bucket, write alerts to the outbox and return the results."""
    return monitoring.check_feed(
        RUN_TIME, Snapshot(spark, folder).feed, _create_empty_outbox(spark)
    )


def feed_alert_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chat notifications that the feed anomaly check writes to an empty outbox."""
    outbox = _create_empty_outbox(spark)
    monitoring.check_feed(RUN_TIME, Snapshot(spark, folder).feed, outbox)
    return outbox.notices()


def feed_deviation_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bucket's deviation from forecast for each gender, OS and source."""
    return attribution.deviation_by_segment(
        Snapshot(spark, folder).feed, CLOSED_BUCKETS, TODAY
    )


def messenger_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each messenger metric's latest bucket for anomalies."""
    messages_df = Snapshot(spark, folder).messages
    results_df = monitoring.check_messenger(
        RUN_TIME, messages_df, _create_empty_outbox(spark)
    )
    return results_df.drop("ts", "deviation_pct")


def segment_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each feed metric's latest bucket for anomalies, per OS and source."""
    feed_df = Snapshot(spark, folder).feed
    results_df = monitoring.check_segments(
        RUN_TIME, feed_df, _create_empty_outbox(spark)
    )
    return results_df.drop("ts", "deviation_pct")


def series_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check the latest bucket of each series of metric readings for anomalies."""
    readings_df = Snapshot(spark, folder).readings
    return monitoring.check_readings(
        RUN_TIME, readings_df, _create_empty_outbox(spark)
    ).drop("ts")


def alert_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's forecast, forecast band and actuals so far for each feed metric."""
    wide_df = series.aggregate_feed_buckets(
        Snapshot(spark, folder).feed, CLOSED_BUCKETS
    )
    filled_df = series.build_log_series(wide_df, series.FEED_METRICS, CLOSED_BUCKETS)
    band_df = seasonal.forecast_band(filled_df, BY_METRIC, CLOSED_BUCKETS, TODAY)
    points_df = seasonal.modelled(band_df).withColumn(
        "point", seasonal.chart_point(TODAY)
    )
    return points_df.select("metric", "point.*")


def log_outage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in the last 30 days during which either log had no events."""
    return quality.find_outages(*Snapshot(spark, folder).logs, CLOSED_BUCKETS)


def late_bucket_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the feed history with on-time rows, as a stream would, then backfill late data."""
    feed_df = Snapshot(spark, folder).feed
    history_table = feed_history.feed_history_table(
        spark, new_scratch_path(spark, "feed-history")
    )
    feed_history.seed_history(feed_df, CLOSED_BUCKETS, history_table)
    return feed_history.repair_history(feed_df, CLOSED_BUCKETS, history_table)


def series_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the metric readings into gap-filled 15-minute series."""
    return series.build_reading_series(Snapshot(spark, folder).readings, CLOSED_BUCKETS)


def series_slot_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, median and spread of each series per time-of-day slot."""
    readings_df = filter_time_range(
        Snapshot(spark, folder).readings, CLOSED_BUCKETS, time="ts"
    )
    return series.time_of_day_stats(series.bucket_readings(readings_df), BY_METRIC)


def series_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each series with enough history into trend, seasonal factor and residual."""
    components_df = seasonal.decompose(
        series_gap_fill(spark, folder), BY_METRIC, CLOSED_BUCKETS.per_day
    )
    fitted_df = components_df.filter(F.col("seasonal").isNotNull())
    return fitted_df.select("metric", "ts", "filled", "trend", "seasonal", "resid")


def _forecast_today_band(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.forecast_band(
        series_gap_fill(spark, folder), BY_METRIC, CLOSED_BUCKETS, TODAY
    )


def series_forecast_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's seasonal profile, forecast and band for each series with enough history."""
    band_df = seasonal.modelled(_forecast_today_band(spark, folder))
    return band_df.select("metric", "hm", "seasonal", "prediction", "low", "high")


def series_outlier_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's runs of consecutive buckets outside the forecast band."""
    return seasonal.outlier_episodes(
        _forecast_today_band(spark, folder), BY_METRIC, TODAY
    )


def series_alert_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay today's 15-minute checks and return the alerts they would have raised."""
    filled_df = series_gap_fill(spark, folder)
    alerts_df = replay.replay_alerts(
        filled_df, BY_METRIC, CLOSED_BUCKETS, since=start_of_day(TODAY)
    )
    return alerts_df.drop("deviation_pct")


def alert_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate alerts on the metric readings against known incidents, per band width.

    Also writes the results for the event logs to a scratch path before returning.
    """
    snapshot = Snapshot(spark, folder)
    inputs = snapshot.readings, *snapshot.logs, snapshot.table("known_incidents")
    return alert_review.review_alerts(
        *inputs, CLOSED_BUCKETS, new_scratch_path(spark, "accuracy")
    )


def series_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest day-ahead forecasts, using yesterday's readings as the holdout set."""
    readings_df = Snapshot(spark, folder).readings
    training_range = Buckets(CLOSED_BUCKETS.start, YESTERDAY.start)
    holdout_df = series.bucket_readings(
        filter_time_range(readings_df, YESTERDAY, time="ts")
    )
    filled_df = series.build_reading_series(readings_df, training_range)
    return seasonal.backtest(filled_df, holdout_df, BY_METRIC, training_range)
