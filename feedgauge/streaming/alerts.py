"""Streaming anomaly detection for the feed, run on each time bucket as it closes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.events import BUCKET_GRACE_PERIOD
from feedgauge.functions.times import shift_timestamp
from feedgauge.operators import series
from feedgauge.operators.replay import replay_alerts
from feedgauge.periods import (
    DAY,
    HISTORY_DAYS,
    QUARTER_HOUR,
    Buckets,
    Days,
    as_utc,
    start_of_day,
)
from feedgauge.plans.feed_history import read_history_buckets, with_day
from feedgauge.plans.monitoring import FEED_SCOPE, store_alerts
from feedgauge.session import cached
from feedgauge.sources.day_table import DayPartitionedTable
from feedgauge.sources.outbox import Outbox
from feedgauge.streaming import runner
from feedgauge.streaming.buckets import aggregate_closed_buckets, filter_on_time_rows


def start_feed_alerts(
    feed_df: DataFrame,
    since: datetime,
    history_table: DayPartitionedTable,
    outbox: Outbox,
    trigger_interval: timedelta | None = None,
    history_start: datetime | None = None,
    bucket_width: timedelta = QUARTER_HOUR,
    grace_period: timedelta = BUCKET_GRACE_PERIOD,
) -> StreamingQuery:
    """Upsert closed buckets into the feed history and check those from ``since`` on for anomalies.

    Each bucket's model is fitted on the history from ``history_start`` (by default, 30 days before
    the bucket's day) up to the bucket itself. Alerts are deduplicated by metric and bucket, so
    replaying a batch or closing many buckets in one batch produces the same alerts.
    """
    since = as_utc(since)

    def get_training_start(day: date) -> datetime:
        return as_utc(history_start or start_of_day(day - HISTORY_DAYS * DAY))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        min_ts, max_ts = series.get_time_bounds(batch_df)
        # Empty buckets aren't stored, but any after the last stored bucket have also closed.
        prior_range = Buckets.closed_at(min_ts, width=bucket_width)
        _, last_stored_ts = series.get_time_bounds(
            read_history_buckets(history_table, prior_range)
        )
        history_table.upsert(
            with_day(batch_df.filter(F.col("users") > 0)),
            ["day", "ts"],
            load_id=load_id,
        )
        check_start = max(
            since, last_stored_ts + bucket_width if last_stored_ts else min_ts
        )
        if check_start <= max_ts:
            for day in Days(check_start.date(), max_ts.date()):
                history_range = Buckets(
                    get_training_start(day),
                    min(start_of_day(day + DAY), max_ts + bucket_width),
                    bucket_width,
                )
                _check_closed_buckets(
                    history_table,
                    history_range,
                    max(check_start, start_of_day(day)),
                    outbox,
                )

    on_time_df = filter_on_time_rows(
        feed_df.filter(F.col("time") >= get_training_start(since.date())),
        bucket_width,
        grace_period,
    )
    closed_df = aggregate_closed_buckets(
        _with_heartbeat_rows(on_time_df, bucket_width + grace_period),
        bucket_width,
        grace_period,
    )
    return runner.start_aggregate_sink(
        closed_df,
        "append",
        write_batch,
        "feed-alerts",
        history_table.path,
        trigger_interval,
    )


def _check_closed_buckets(
    history_table: DayPartitionedTable,
    history_range: Buckets,
    since: datetime,
    outbox: Outbox,
) -> None:
    series_df = series.build_log_series(
        read_history_buckets(history_table, history_range),
        series.FEED_METRICS,
        history_range,
    )
    with cached(
        replay_alerts(series_df, ["metric"], history_range, since)
    ) as alerts_df:
        store_alerts(alerts_df, ["metric"], FEED_SCOPE, outbox)


def _with_heartbeat_rows(df: DataFrame, close_delay: timedelta) -> DataFrame:
    """Add a heartbeat row for each event, in the latest bucket that the event closes.

    Heartbeats have a null user and action, so they don't affect any metric. They force the bucket
    to be emitted even if it is empty, so an outage is checked as soon as it can be detected.
    """
    exploded_df = df.withColumn("is_real", F.explode(F.lit([True, False])))
    is_real = F.col("is_real")
    return exploded_df.select(
        F.when(is_real, F.col("time"))
        .otherwise(shift_timestamp("time", -close_delay))
        .alias("time"),
        *(F.when(is_real, F.col(name)).alias(name) for name in ("user_id", "action")),
    )
