"""Filter, union and top-N helpers for the event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.periods import Buckets, Days

FEED, MESSAGES = LOGS = ("feed", "messages")


def filter_time_range(
    log: DataFrame, time_range: Days | Buckets, time: str = "time"
) -> DataFrame:
    """Filter to a time range, using the raw timestamp to allow Parquet predicate pushdown.

    Archived logs have the UTC date as ``event_date``, which is also filtered for partition pruning.
    """
    filtered = log.filter(
        (F.col(time) >= time_range.start) & (F.col(time) < time_range.end)
    )
    if "event_date" in log.columns:
        days = time_range if isinstance(time_range, Days) else time_range.days
        filtered = filtered.filter(F.col("event_date").between(days.first, days.last))
    return filtered


def filter_known_users(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id``."""
    return log.filter(F.col("user_id").isNotNull())


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, with the source in a ``log`` column. Missing columns are set to null."""
    return feed.withColumn("log", F.lit(FEED)).unionByName(
        messages.withColumn("log", F.lit(MESSAGES)), allowMissingColumns=True
    )


def first_n_rows(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return a deterministic preview: the first ``count`` rows, with their ``position``.

    Rows are sorted by ``order_by`` ascending, nulls last. Each task keeps only its own first rows,
    and row numbers are assigned after the limit.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    position = F.row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(count).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return each group's top ``count`` rows, with ``position`` starting at 1.

    Rows are sorted by ``order_by`` descending, nulls last. Spark applies the limit within each task
    before the shuffle, so a skewed group shuffles at most ``count`` rows per task.
    """
    rank_window = Window.partitionBy(*by).orderBy(
        *(F.desc_nulls_last(name) for name in order_by)
    )
    other_cols = [name for name in df.columns if name not in by]
    ranked = df.select(
        *by, F.row_number().over(rank_window).alias("position"), *other_cols
    )
    return ranked.filter(F.col("position") <= count)
