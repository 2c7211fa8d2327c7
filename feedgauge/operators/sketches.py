"""Approximate distinct user counts with HyperLogLog sketches, which have a bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.times import bucket_start, explode_days, utc_date
from feedgauge.operators.logs import (
    LOGS,
    union_logs,
    filter_time_range,
    filter_known_users,
)
from feedgauge.periods import Buckets, Days

# 2^14 registers: at most 16 KiB per sketch, for a standard error of about 0.8%.
HLL_PRECISION = 14
COMBINED_LOG = "either"


def estimate_bucket_users(
    feed: DataFrame, buckets: Buckets, precision: int = HLL_PRECISION
) -> DataFrame:
    """Count ``actions`` and estimate distinct ``users`` per bucket without shuffling user IDs."""
    approx_users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision))
    return (
        filter_known_users(filter_time_range(feed, buckets))
        .groupBy(bucket_start("time", buckets.width).alias("ts"))
        .agg(F.count("*").alias("actions"), approx_users.alias("users"))
    )


def build_daily_sketches(
    feed: DataFrame, messages: DataFrame, days: Days, precision: int = HLL_PRECISION
) -> DataFrame:
    """Build one HLL ``sketch`` of active users per ``day`` and ``log``."""
    return (
        filter_known_users(
            union_logs(filter_time_range(feed, days), filter_time_range(messages, days))
        )
        .groupBy(utc_date("time").alias("day"), "log")
        .agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))
    )


def estimate_rolling_users(
    sketches: DataFrame, days: Days, window_days: int = 7
) -> DataFrame:
    """Estimate distinct ``users`` per log and across logs over each day's trailing window."""
    window_ends = F.sequence("day", F.date_add("day", window_days - 1))
    window_sketches = sketches.select(
        F.explode(window_ends).alias("day"), "log", "sketch"
    )
    date_spine = (
        sketches.sparkSession.tvf.explode(F.lit(list(LOGS)))
        .toDF("log")
        .withColumn("day", explode_days(days))
    )
    return (
        window_sketches.filter(F.col("day").between(days.first, days.last))
        .unionByName(date_spine, allowMissingColumns=True)
        .withColumn("audience", F.explode(F.array("log", F.lit(COMBINED_LOG))))
        .groupBy("day", "audience")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
    )
