"""Helpers for starting and awaiting streaming queries that write through ``foreachBatch``."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgauge.session import cached, default_settings

BatchWriter = Callable[[DataFrame, str], None]

# Per-user state outgrows the heap, so use RocksDB. Changelog checkpointing saves only the changes,
# and disabling row count tracking avoids a read on every write. Session settings take precedence.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()
_EARLIEST_CLOSE_METRIC = "earliest_close"


class OutOfOrderRowsError(RuntimeError):
    """Raised when on-time rows are dropped because they were read after their bucket closed."""


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    output_dir: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or until it has caught up if None."""
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds():f} seconds"
        )
    # A query copies the session config on startup, so the defaults are only needed until then.
    with _QUERY_START_LOCK, default_settings(spark, _ROCKSDB_STATE_CONFIG):
        return writer.option(
            "checkpointLocation", f"{output_dir}/_checkpoints/{name}"
        ).start()


def start_batch_sink(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    name: str,
    output_dir: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a load ID that is stable across replays."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"{name}-{batch_id}")
    )
    return start(stream_df.sparkSession, writer, name, output_dir, trigger_interval)


def start_aggregate_sink(
    aggregated_df: DataFrame,
    output_mode: str,
    write_batch: BatchWriter,
    name: str,
    output_dir: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Like ``start_batch_sink``, but for the output of a stateful aggregation.

    State is updated as the output is consumed, so each batch is fully materialized exactly once,
    even if ``write_batch`` doesn't read it.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                write_batch(batch_df, f"{name}-{batch_id}")

    writer = aggregated_df.writeStream.outputMode(output_mode).foreachBatch(
        materialize_and_write
    )
    return start(aggregated_df.sparkSession, writer, name, output_dir, trigger_interval)


def observe_expected_rows(df: DataFrame, bucket_end: Column) -> DataFrame:
    """Observe the earliest bucket end, so ``await_query`` can detect rows the watermark drops."""
    return df.observe(
        _EARLIEST_CLOSE_METRIC, F.min(F.unix_seconds(bucket_end)).alias("second")
    )


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate. Stop it and raise if the watermark drops an expected row."""
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(timeout=10)
        for batch_progress in (
            json.loads(progress.json) for progress in query.recentProgress
        ):
            if _has_dropped_expected_rows(batch_progress):
                query.stop()
                raise OutOfOrderRowsError(
                    f"batch {batch_progress['batchId']} had on-time rows for buckets that were already "
                    "closed, which are now too low: the files' dates don't follow loaded_at. "
                    "Repair the history or start afresh, and read such a backlog in one batch"
                )


def _has_dropped_expected_rows(batch_progress: dict) -> bool:
    earliest_close = (
        batch_progress.get("observedMetrics", {})
        .get(_EARLIEST_CLOSE_METRIC, {})
        .get("second")
    )
    has_dropped_rows = any(
        operator["numRowsDroppedByWatermark"]
        for operator in batch_progress["stateOperators"]
    )
    if earliest_close is None or not has_dropped_rows:
        return False
    return (
        earliest_close
        <= datetime.fromisoformat(batch_progress["eventTime"]["watermark"]).timestamp()
    )
