"""Raw log ingestion: load text exports and archive the logs partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_date
from feedgauge.operators.logs import FEED, MESSAGES
from feedgauge.operators.quality import log_manifest
from feedgauge.session import cached, default_settings, run_concurrently
from feedgauge.sources import exports
from feedgauge.sources.day_table import repartition_by_salted_day
from feedgauge.sources.parquet import (
    read_all_files,
    read_validated_table,
    read_table,
    overwrite_table,
)
from feedgauge.sources.schemas import (
    FEED_ACTIONS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    STRING,
    schema,
)

# Maps each export table to the line statuses routed to it and their outcome label.
_EXPORT_TABLE_ROUTES = {
    "actions": ((exports.STATUS_OK,), "loaded"),
    "skipped": (exports.SKIPPED, "skipped"),
    "quarantine": (exports.REJECTED, "rejected"),
}

# Adjacent log rows are close in time, so they are archived together in blocks of this size.
_BLOCK_ROWS = 50_000

# Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping.
_TIMESTAMP_STATISTICS_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


@dataclass(frozen=True)
class ExportStore:
    """A directory that routes each export line to one of three tables, partitioned by ``load``.

    ``actions`` holds the parsed values of valid lines, ``quarantine`` the raw invalid lines, and
    ``skipped`` the blank lines and headers. Every row keeps its status and source location.
    """

    spark: SparkSession
    path: str

    def load(self, lines: DataFrame, load_id: str) -> None:
        """Parse and write lines, given as ``line`` plus source columns such as ``file_name``.

        Reloading with the same ``load_id`` overwrites only that load's partitions.
        """
        with cached(exports.parse_lines(lines)) as parsed_df:
            for table, (statuses, _) in _EXPORT_TABLE_ROUTES.items():
                drop_cols = (
                    ["line"]
                    if table == "actions"
                    else exports.EXPORTED_ACTIONS_SCHEMA.names
                )
                table_df = parsed_df.filter(F.col("status").isin(*statuses)).drop(
                    *drop_cols
                )
                overwrite_table(
                    table_df, f"{self.path}/{table}/load={quote(load_id, safe='')}"
                )

    def read(self, table: str) -> DataFrame:
        """Read one of the three tables across all loads."""
        return self.spark.read.parquet(f"{self.path}/{table}").drop("load")

    def outcomes(self) -> DataFrame:
        """Return every stored line's source location and status, with parsed values if valid."""
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, map(self.read, _EXPORT_TABLE_ROUTES)).drop("line")

    def file_counts(self) -> DataFrame:
        """Count the ``loaded``, ``skipped`` and ``rejected`` lines of each file."""
        lines = read_all_files(
            self.spark, self.path, schema(file_name=STRING, status=STRING)
        )
        counts = (
            F.count_if(F.col("status").isin(*statuses)).alias(outcome)
            for statuses, outcome in _EXPORT_TABLE_ROUTES.values()
        )
        return lines.groupBy("file_name").agg(*counts)


def archive_logs(
    spark: SparkSession, feed_path: str, messages_path: str, output_dir: str
) -> DataFrame:
    """Write both logs partitioned by day, and return a manifest of the resulting archive.

    Jobs that read ``output_dir/feed`` and ``output_dir/messages`` benefit from partition pruning.
    Every file is validated before anything is written. A rerun overwrites the days it writes.
    """
    logs = {
        FEED: read_validated_table(spark, feed_path, FEED_ACTIONS_SCHEMA),
        MESSAGES: read_validated_table(spark, messages_path, MESSAGE_ACTIONS_SCHEMA),
    }
    write_tasks = (
        partial(_write_partitioned_by_day, log, f"{output_dir}/{name}")
        for name, log in logs.items()
    )
    with default_settings(spark, _TIMESTAMP_STATISTICS_CONF):
        return log_manifest(*run_concurrently(spark, *write_tasks))


def _write_partitioned_by_day(log: DataFrame, path: str) -> DataFrame:
    # Salt by file and row position, which distinguish exact duplicates and are stable on retries.
    salt = F.hash("_metadata.file_path") + F.floor(
        F.col("_metadata.row_index") / _BLOCK_ROWS
    )
    partitioned_df = repartition_by_salted_day(
        log.withColumn("event_date", utc_date("time")), "event_date", salt
    )
    (
        partitioned_df.sortWithinPartitions("event_date", "time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
    return read_table(log.sparkSession, path, partitioned_df.schema)
