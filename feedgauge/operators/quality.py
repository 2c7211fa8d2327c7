"""Data quality checks for the raw logs: completeness, invalid rows and outages."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.events import is_like, is_view, missed_nightly_load
from feedgauge.functions.times import (
    bucket_start,
    duration_seconds,
    shift_timestamp,
    utc_date,
)
from feedgauge.operators.joins import add_group_placeholders
from feedgauge.operators.logs import FEED, LOGS, MESSAGES, union_logs, filter_time_range
from feedgauge.periods import Buckets

# Duplicate detection holds a task's rows in memory, at up to 500 bytes per row.
ROWS_PER_TASK = 1_000_000
_HASH_BINS = 4096


def count_non_nulls(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``row_count`` and a non-null count, ``n_<column>``, per other column."""
    counts = (
        F.count(name).alias(f"n_{name}") for name in rows.columns if name not in by
    )
    return rows.groupBy(*by).agg(F.count("*").alias("row_count"), *counts)


def log_manifest(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the row count, distinct users, and first and last event time per log and day."""
    return (
        union_logs(feed, messages)
        .groupBy("log", utc_date("time").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def audit_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per log and day. A row can fail several.

    ``no_user`` and ``no_target`` count null ids. ``repeats`` counts duplicates of an earlier row,
    ignoring load time. ``late`` counts rows that missed the nightly load, and ``ahead`` counts rows
    whose event time is after their load time.
    """
    is_known_action = F.coalesce(is_view() | is_like(), F.lit(False))
    return _audit_log(feed, FEED, "post_id", ~is_known_action).unionByName(
        _audit_log(messages, MESSAGES, "receiver_id", F.lit(False))
    )


def _audit_log(
    log: DataFrame, name: str, target_col: str, is_unknown_action: Column
) -> DataFrame:
    # Put the highest-cardinality column first, since spills are sorted by the leading key.
    keys = [
        "time",
        *(column for column in log.columns if column not in ("time", "loaded_at")),
    ]
    timing_checks = {
        "late": missed_nightly_load(),
        "ahead": F.col("time") > F.col("loaded_at"),
    }
    counts = [
        F.count("*").alias("copies"),
        *(F.count_if(check).alias(check) for check in timing_checks),
    ]
    # Partition by user and hour: those rows are similar, so they compress well in the shuffle.
    rows = log.withColumns(
        {**timing_checks, "hour_start": bucket_start("time", timedelta(hours=1))}
    )
    distinct_rows = _aggregate_high_cardinality(
        rows, keys, ["user_id", "hour_start"], counts
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    daily = distinct_rows.groupBy(utc_date("time").alias("event_date")).agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(F.col("user_id").isNull()).alias("no_user"),
        count_rows_where(F.col(target_col).isNull()).alias("no_target"),
        count_rows_where(is_unknown_action).alias("unknown_action"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum("late").alias("late"),
        F.sum("ahead").alias("ahead"),
    )
    return daily.select(F.lit(name).alias("log"), "*")


def _aggregate_high_cardinality(
    rows: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by nearly unique ``keys``, in tasks of about ``ROWS_PER_TASK`` rows.

    A plain ``groupBy`` would hold each input split in memory for a partial aggregation that merges
    almost nothing. Instead, rows are first repartitioned by ``partition_cols``, which must be
    functionally dependent on the keys. A hot partition key would overload one task, so skew is
    detected by counting rows per hash bin. Skewed bins use the plain ``groupBy``, which merges
    duplicates map-side and distributes the remaining rows.
    """
    hash_bin = F.pmod(F.xxhash64(*partition_cols), F.lit(_HASH_BINS))
    bin_sizes = dict(rows.groupBy(hash_bin).count().collect())
    skew_threshold = sum(bin_sizes.values()) / _HASH_BINS + ROWS_PER_TASK
    is_skewed = hash_bin.isin(
        [bin_id for bin_id, size in bin_sizes.items() if size > skew_threshold]
    )
    min_partitions = math.ceil(
        sum(size for size in bin_sizes.values() if size <= skew_threshold)
        / ROWS_PER_TASK
    )
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    non_skewed, skewed = (
        subset.groupBy(*dict.fromkeys([*keys, *partition_cols])).agg(*aggregates)
        for subset in (
            rows.filter(~is_skewed).repartition(num_partitions, *partition_cols),
            rows.filter(is_skewed),
        )
    )
    return non_skewed.unionByName(skewed)


def find_outages(feed: DataFrame, messages: DataFrame, buckets: Buckets) -> DataFrame:
    """Find runs of consecutive empty time buckets in each log, which a stream would never emit.

    The window has one row per log and non-empty bucket, so the time range bounds its size.
    """
    active_buckets = union_logs(
        filter_time_range(feed, buckets), filter_time_range(messages, buckets)
    ).select("log", bucket_start("time", buckets.width).alias("ts"))
    # Add a sentinel row per log at the end of the range to close any trailing gap.
    boundaries = add_group_placeholders(active_buckets.distinct(), "log", LOGS).select(
        "log", F.coalesce("ts", F.lit(buckets.end)).alias("gap_end")
    )
    previous_bucket = F.lag("gap_end").over(
        Window.partitionBy("log").orderBy("gap_end")
    )
    gap_start = F.coalesce(
        shift_timestamp(previous_bucket, buckets.width), F.lit(buckets.start)
    )
    gap_seconds = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return (
        boundaries.select("log", gap_start.alias("gap_start"), "gap_end")
        .withColumn(
            "slots", (gap_seconds / duration_seconds(buckets.width)).cast("long")
        )
        .filter(F.col("slots") > 0)
    )
