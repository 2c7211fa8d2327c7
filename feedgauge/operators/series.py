"""Build fixed-interval time series from the logs or from raw readings.

Series are stored in long format: key columns that identify the series, ``ts`` and ``value``. Rows
are aggregated per bucket before they are partitioned by series, so a series' size is bounded by
the time range: under 3,000 points for a month of 15-minute buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.events import count_likes, count_views
from feedgauge.functions.ratios import ctr_percent
from feedgauge.functions.statistics import sorted_quantile
from feedgauge.functions.times import (
    bucket_start,
    duration_seconds,
    slot_label,
    slot_number,
)
from feedgauge.operators.logs import filter_time_range, filter_known_users
from feedgauge.periods import QUARTER_HOUR, Buckets
from feedgauge.session import repartition_for_parallelism

FEED_METRICS = ("users", "views", "likes", "ctr")
MESSENGER_METRICS = ("messages", "senders", "receivers")

# Adjacent buckets packed into one shuffle row, enough to amortize the size of the key. More would
# save little: each reading is tested against every column, and an isolated one takes a full row.
_BUCKETS_PER_ROW = 24


def aggregate_feed_buckets(
    feed: DataFrame, buckets: Buckets, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ``users``, ``views``, ``likes`` and ``ctr`` (percent) per non-empty bucket."""
    return (
        filter_known_users(filter_time_range(feed, buckets))
        .groupBy(*by, bucket_start("time", buckets.width).alias("ts"))
        .agg(F.count_distinct("user_id").alias("users"), count_views(), count_likes())
        .withColumn("ctr", ctr_percent())
    )


def aggregate_messenger_buckets(messages: DataFrame, buckets: Buckets) -> DataFrame:
    """Count ``messages`` and exact distinct ``senders`` and ``receivers`` per non-empty bucket."""
    return (
        filter_known_users(filter_time_range(messages, buckets))
        .groupBy(bucket_start("time", buckets.width).alias("ts"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("user_id").alias("senders"),
            F.count_distinct("receiver_id").alias("receivers"),
        )
    )


def unpivot_metrics(
    wide_df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metric columns to long format: ``(*by, ts, metric, value)``."""
    cast_df = wide_df.withColumns(
        {name: F.col(name).cast("double") for name in metrics}
    )
    return cast_df.unpivot([*by, "ts"], list(metrics), "metric", "value")


def empty_bucket_value() -> Column:
    """Return a log ``metric``'s fill value for an empty bucket: 0 for counts, null for CTR."""
    return F.when(F.col("metric") != "ctr", 0.0)


def bucket_readings(
    readings: DataFrame, width: timedelta = QUARTER_HOUR, *, by_metric: bool = False
) -> DataFrame:
    """Return the maximum finite reading per metric and bucket, as early ones can only undercount.

    With ``by_metric``, the result is partitioned by metric so that ``fill_gaps`` avoids a shuffle.
    """
    finite = readings.filter(F.abs("value") < float("inf"))
    if by_metric:
        return _repartition_by_metric(finite, width)
    per_bucket = finite.groupBy("metric", bucket_start("ts", width).alias("ts"))
    return per_bucket.agg(F.max("value").alias("value"))


def _repartition_by_metric(readings: DataFrame, width: timedelta) -> DataFrame:
    """Pivot adjacent buckets into columns, repartition by metric, and unpivot.

    The metric name and timestamp are larger than the value, so they are shuffled once per pivoted
    row. Map-side aggregation still applies, so extra readings in a bucket add no shuffle rows.
    """
    start = bucket_start("ts", _BUCKETS_PER_ROW * width)
    # A null timestamp gives a null start. Such readings go in the first column of that row.
    elapsed = F.coalesce(F.unix_seconds("ts") - F.unix_seconds(start), F.lit(0))
    step = (elapsed / duration_seconds(width)).cast("int")
    max_values = {
        f"value_{n}": F.max(F.when(F.col("step") == n, F.col("value")))
        for n in range(_BUCKETS_PER_ROW)
    }
    wide_df = (
        readings.select("metric", start.alias("start"), step.alias("step"), "value")
        .groupBy("metric", "start")
        .agg(*(value.alias(name) for name, value in max_values.items()))
    )
    ts = F.timestamp_seconds(
        F.unix_seconds("start") + F.col("step") * duration_seconds(width)
    )
    return (
        repartition_for_parallelism(wide_df, "metric")
        .select(
            "metric", "start", F.posexplode(F.array(*max_values)).alias("step", "value")
        )
        .filter(F.col("value").isNotNull())
        .select("metric", ts.alias("ts"), "value")
    )


def fill_gaps(
    points: DataFrame,
    by: Sequence[str],
    buckets: Buckets,
    fill_value: Column | None = None,
    max_tasks: int | None = None,
) -> DataFrame:
    """Fill each series' missing buckets, from its first positive value to the end of ``buckets``.

    Returns ``(*by, ts, slot, value, filled, carried)``. Missing buckets get ``fill_value``, or null
    by default. A multiplicative model needs positive values in every seasonal phase, so ``filled``
    forward-fills the last positive value over null and non-positive ones.
    """
    window = Window.partitionBy(*by).orderBy("ts")
    positive_value = F.when(F.col("value") > 0, F.col("value"))
    next_ts = F.coalesce(F.lead("ts").over(window), F.lit(buckets.end))
    intervals = repartition_for_parallelism(points, *by, max_tasks=max_tasks).select(
        *by,
        "value",
        F.last(positive_value, ignorenulls=True).over(window).alias("filled"),
        F.unix_seconds("ts").alias("start"),
        (F.unix_seconds(next_ts) - 1).alias("stop"),
    )
    steps = F.posexplode(
        F.sequence("start", "stop", duration_seconds(buckets.width))
    ).alias("step", "second")
    ts = F.timestamp_seconds("second")
    value = F.when(F.col("step") == 0, F.col("value")).otherwise(fill_value)
    return (
        intervals.filter(F.col("filled").isNotNull())
        .select(*by, "value", "filled", steps)
        .select(
            *by,
            ts.alias("ts"),
            slot_number(ts, buckets.width).alias("slot"),
            value.alias("value"),
            "filled",
            (~value.eqNullSafe(F.col("filled"))).alias("carried"),
        )
    )


def build_log_series(
    wide_df: DataFrame, metrics: Sequence[str], buckets: Buckets, by: Sequence[str] = ()
) -> DataFrame:
    """Build a gap-filled series per ``by`` key and ``metric`` of a log; see ``fill_gaps``."""
    points = unpivot_metrics(wide_df, metrics, by)
    max_tasks = None if by else len(metrics)
    return fill_gaps(points, [*by, "metric"], buckets, empty_bucket_value(), max_tasks)


def build_reading_series(readings: DataFrame, buckets: Buckets) -> DataFrame:
    """Build gap-filled series from raw ``(metric, ts, value)`` readings; see ``fill_gaps``."""
    points = bucket_readings(
        filter_time_range(readings, buckets, time="ts"), buckets.width, by_metric=True
    )
    return fill_gaps(points, ["metric"], buckets)


def get_time_bounds(points: DataFrame) -> list[datetime | None]:
    """Return the minimum and maximum ``ts`` in UTC. Both are None if there are no rows."""
    bounds = points.agg(
        F.unix_seconds(F.min("ts")), F.unix_seconds(F.max("ts"))
    ).first()
    return [
        None if seconds is None else datetime.fromtimestamp(seconds, UTC)
        for seconds in bounds
    ]


def time_of_day_stats(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each series' mean and exact median, p10 and p90 per time of day, ``hm``.

    Each group has one value per day, so it is small enough to collect and sort as an array.
    """
    slots = points.groupBy(*by, slot_number("ts", timedelta(minutes=1))).agg(
        F.min("ts").alias("ts"),
        F.count("value").alias("days"),
        F.avg("value").alias("mean"),
        F.sort_array(F.collect_list("value")).alias("values"),
    )
    levels = {"median": 0.5, "p10": 0.1, "p90": 0.9}
    return slots.select(
        *by,
        slot_label("ts").alias("hm"),
        "days",
        "mean",
        *(
            sorted_quantile("values", level).alias(name)
            for name, level in levels.items()
        ),
    ).withColumn("spread", F.col("p90") - F.col("p10"))
