"""Reader and reference dates for a point-in-time snapshot of the app's tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators.experiments import Experiment
from feedgauge.periods import Buckets, Days
from feedgauge.sources import schemas
from feedgauge.sources.parquet import read_stream, read_table

RUN_TIME = datetime(2022, 4, 20, 18, 10, tzinfo=UTC)
TODAY = RUN_TIME.date()
YESTERDAY = Days.before(TODAY)
LAST_WEEK = Days.before(TODAY, 7)
COMPLETE_DAYS = Days(date(2022, 3, 14), YESTERDAY.last)
CLOSED_BUCKETS = Buckets.closed_at(RUN_TIME)
RANKING_TEST = Experiment(
    Days(date(2022, 4, 4), date(2022, 4, 10)), control=1, treatment=2
)

TABLES = {
    "feed_actions": schemas.FEED_ACTIONS_SCHEMA,
    "message_actions": schemas.MESSAGE_ACTIONS_SCHEMA,
    "feed_export_lines": schemas.EXPORT_LINES_SCHEMA,
    "metric_readings": schemas.METRIC_READINGS_SCHEMA,
    "experiments": schemas.EXPERIMENTS_SCHEMA,
    "experiment_plans": schemas.EXPERIMENT_PLANS_SCHEMA,
    "known_incidents": schemas.KNOWN_INCIDENTS_SCHEMA,
    "stored_summary": schemas.SEGMENT_SUMMARY_SCHEMA,
    "stored_outbox": schemas.NOTICES_SCHEMA,
    "notice_queue": schemas.NOTICES_SCHEMA,
}


@dataclass(frozen=True)
class Snapshot:
    """Reads each table in ``TABLES`` from ``<folder>/<name>.parquet`` (a file or directory)."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(table_name), TABLES[table_name])

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        return read_stream(self.spark, self.path(table_name), TABLES[table_name])

    @property
    def feed(self) -> DataFrame:
        """The feed event log."""
        return self.table("feed_actions")

    @property
    def messages(self) -> DataFrame:
        """The message event log."""
        return self.table("message_actions")

    @property
    def logs(self) -> tuple[DataFrame, DataFrame]:
        """The feed and message event logs, in that order."""
        return self.feed, self.messages

    @property
    def readings(self) -> DataFrame:
        """Metric readings from the app's other product surfaces."""
        return self.table("metric_readings")
