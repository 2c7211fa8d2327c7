"""Pre-aggregated feed metrics per time bucket, so that monitoring needn't rescan the log."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.events import arrived_on_time
from feedgauge.functions.times import bucket_start, utc_date
from feedgauge.operators import series
from feedgauge.operators.logs import filter_time_range
from feedgauge.periods import Buckets
from feedgauge.session import materialize
from feedgauge.sources.day_table import DayPartitionedTable
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import DATE, DOUBLE, LONG, TIMESTAMP, schema

FEED_HISTORY_SCHEMA = schema(
    ts=TIMESTAMP, users=LONG, views=LONG, likes=LONG, ctr=DOUBLE, day=DATE
)

# Maximum lag between concurrent log writers: files may appear out of `loaded_at` order.
WRITER_LAG = timedelta(hours=1)
_PROGRESS_FILE = "_progress.json"


def feed_history_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the table of feed users, views, likes and CTR, with one row per bucket."""
    return DayPartitionedTable(spark, path, FEED_HISTORY_SCHEMA, "day", small_days=True)


def with_day(df: DataFrame) -> DataFrame:
    """Add the ``day`` partition column, derived from ``ts``."""
    return df.withColumn("day", utc_date("ts"))


def read_history_buckets(history: DayPartitionedTable, buckets: Buckets) -> DataFrame:
    """Read the rows of a history table within the given bucket range."""
    return filter_time_range(history.read(buckets.days), buckets, time="ts").drop("day")


def seed_history(
    feed: DataFrame, buckets: Buckets, history: DayPartitionedTable
) -> None:
    """Backfill the buckets' day partitions from on-time rows only, as a stream would have.

    A new stream can then alert immediately, without first processing a month of the log.
    """
    history.replace_days(
        with_day(series.aggregate_feed_buckets(feed.filter(arrived_on_time()), buckets))
    )


def update_history(
    feed: DataFrame,
    buckets: Buckets,
    history: DayPartitionedTable,
    writer_lag: timedelta = WRITER_LAG,
) -> None:
    """Upsert the buckets that have closed, or gained rows however late, since the last update.

    New rows are detected with a ``loaded_at`` watermark, so files loaded earlier are skipped. The
    first update aggregates every bucket.
    """
    table_dir = Folder(history.spark, history.path)
    start = int(buckets.start.timestamp())
    end = int(buckets.end.timestamp())
    try:
        processed_start, processed_end, watermark = json.loads(
            table_dir.read_note(_PROGRESS_FILE)
        )
    except json.JSONDecodeError:
        processed_start = processed_end = watermark = start
    bucket = F.unix_seconds(bucket_start("time", buckets.width))
    since = datetime.fromtimestamp(watermark, UTC) - writer_lag
    recent_df = filter_time_range(feed, buckets).filter(F.col("loaded_at") >= since)
    changed_buckets, max_loaded_at = recent_df.agg(
        F.collect_set(bucket), F.max(F.unix_seconds("loaded_at"))
    ).first()
    all_buckets = range(start, end, int(buckets.width.total_seconds()))
    stale_buckets = {
        *changed_buckets,
        *(ts for ts in all_buckets if not processed_start <= ts < processed_end),
    }
    if stale_buckets:
        refresh_range = Buckets(
            datetime.fromtimestamp(min(stale_buckets), UTC), buckets.end, buckets.width
        )
        events = feed.withColumn("bucket", bucket).filter(
            f"bucket IN ({', '.join(map(str, stale_buckets))})"
        )
        history.upsert(
            with_day(series.aggregate_feed_buckets(events, refresh_range)),
            ["day", "ts"],
        )
    table_dir.write_note(
        _PROGRESS_FILE, json.dumps([start, end, min(max_loaded_at or watermark, end)])
    )


def repair_history(
    feed: DataFrame, buckets: Buckets, history: DayPartitionedTable
) -> DataFrame:
    """Recompute the buckets, including late rows that a stream dropped, and upsert corrections.

    Returns the stored buckets that the log has rows for, each with its ``change``: 'inserted',
    'updated' or 'unchanged'.
    """
    history.recover()
    counts = F.struct("users", "views", "likes")
    stored_df = read_history_buckets(history, buckets).select(
        "ts", counts.alias("before")
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != counts, "updated")
        .otherwise("unchanged")
    )
    recomputed_df = materialize(
        series.aggregate_feed_buckets(feed, buckets)
        .join(stored_df, "ts", "left")
        .withColumn("change", change_type)
    )
    history.upsert(
        with_day(recomputed_df.filter(F.col("change") != "unchanged")), ["day", "ts"]
    )
    return read_history_buckets(history, buckets).join(
        recomputed_df.select("ts", "change"), "ts"
    )
