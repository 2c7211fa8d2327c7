"""Idempotent streaming ingestion of notice requests and export file lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedgauge.plans.ingest import ExportStore
from feedgauge.sources.outbox import Outbox
from feedgauge.streaming import runner


def start_outbox(
    requests_df: DataFrame, outbox: Outbox, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Store the first request to arrive for each key, deduplicating against the outbox itself."""
    return runner.start_batch_sink(
        requests_df,
        lambda batch_df, _: outbox.add(batch_df),
        "requests",
        outbox.path,
        trigger_interval,
    )


def start_export_ingest(
    lines_df: DataFrame,
    export_store: ExportStore,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Ingest ``(file_name, line)`` rows from ``read_export_stream``, one load per micro-batch."""
    return runner.start_batch_sink(
        lines_df, export_store.load, "exports", export_store.path, trigger_interval
    )
