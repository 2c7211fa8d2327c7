"""Anomaly attribution: find the segments that deviate most from their own forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.events import count_likes, count_views
from feedgauge.functions.ratios import snap_to_zero
from feedgauge.functions.times import bucket_start
from feedgauge.operators import seasonal, series
from feedgauge.operators.logs import filter_time_range, filter_known_users
from feedgauge.periods import Buckets
from feedgauge.session import materialize

_COUNT_METRICS = ("views", "likes")


def deviation_by_segment(
    feed: DataFrame,
    buckets: Buckets,
    today: date,
    dimensions: Sequence[str] = ("gender", "os", "source"),
) -> DataFrame:
    """Compare the last bucket's views and likes to a forecast per ``dimension`` and ``segment``.

    ``excess`` is the value minus its prediction. ``share`` is that excess divided by the total
    absolute excess in the dimension, so it is near 1 or -1 when one segment explains the anomaly.
    A segment with too little history is flagged ``is_new`` and has a null prediction, so its
    entire value counts as excess.
    """
    dimension_cols = [F.col(name).cast("string").alias(name) for name in dimensions]
    segments = (
        filter_known_users(filter_time_range(feed, buckets))
        .groupBy(*dimensions, bucket_start("time", buckets.width).alias("ts"))
        .agg(count_views(), count_likes())
        .unpivot(["ts", *_COUNT_METRICS], dimension_cols, "dimension", "segment")
        .groupBy("dimension", "segment", "ts")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_METRICS))
    )
    series_keys = ["dimension", "segment", "metric"]
    filled_series = series.build_log_series(
        segments, _COUNT_METRICS, buckets, series_keys[:-1]
    )
    expected = F.coalesce("prediction", F.lit(0))
    is_new = F.col("prediction").isNull()
    excess = snap_to_zero(F.col("value") - expected, seasonal.BAND_TOLERANCE)
    latest = materialize(
        seasonal.forecast_band(filled_series, series_keys, buckets, today)
        .filter(F.col("ts") == buckets.last)
        .select(
            *series_keys,
            "value",
            "prediction",
            is_new.alias("is_new"),
            excess.alias("excess"),
        )
    )
    # Small enough to broadcast: one row per dimension and metric.
    totals = latest.groupBy("dimension", "metric").agg(
        F.sum(F.abs("excess")).alias("total")
    )
    share = F.try_divide("excess", "total").alias("share")
    return latest.join(F.broadcast(totals), ["dimension", "metric"]).select(
        *latest.columns, share
    )
