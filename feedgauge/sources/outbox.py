"""Outbox tables that store chat notices and their chart data for a downstream delivery service."""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from feedgauge.session import cached
from feedgauge.sources.append_table import AppendTable
from feedgauge.sources.day_table import DayPartitionedTable
from feedgauge.sources.folders import Folder
from feedgauge.sources.parquet import read_all_files
from feedgauge.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    NOTICES_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)

ALERT_DETAILS_SCHEMA = schema(
    notice_key=STRING,
    metric=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
    prediction=DOUBLE,
    low=DOUBLE,
    high=DOUBLE,
    chart=ArrayType(
        schema(hm=STRING, prediction=DOUBLE, low=DOUBLE, high=DOUBLE, value=DOUBLE)
    ),
)
REPORT_CHARTS_SCHEMA = schema(
    report_date=DATE, panel=STRING, day=DATE, series=STRING, value=DOUBLE
)

_KEY_INDEX_SCHEMA = schema(bucket=INT, notice_key=STRING)
_NUM_KEY_BUCKETS = 4096
_LATEST_APPEND = "_latest_append"


@dataclass(frozen=True)
class Outbox:
    """An append-only store of notices, deduplicated by key. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def notices(self) -> DataFrame:
        """Return the stored notices as ``(notice_key, channel, ts, text)``."""
        return read_all_files(self.spark, f"{self.path}/notices", NOTICES_SCHEMA)

    def holds(self, notice_key: str) -> bool:
        """Return whether a notice with the given key exists."""
        return not self.notices().filter(F.col("notice_key") == notice_key).isEmpty()

    def add(self, requests_df: DataFrame) -> None:
        """Insert the earliest request for each new key, ignoring requests with null fields.

        Ties are broken by channel, then text, in ascending order, so retries are deterministic.
        """
        earliest_df = (
            requests_df.dropna(subset=NOTICES_SCHEMA.names)
            .groupBy("notice_key")
            .agg(F.min(F.struct("ts", "channel", "text")).alias("request"))
        )
        self.add_unique(earliest_df.select("notice_key", "request.*"))

    def add_unique(self, notices_df: DataFrame) -> None:
        """Like ``add``, but skip the deduplication shuffle. Requires unique keys and no nulls."""
        self._append_new(notices_df, "notices", NOTICES_SCHEMA)

    def alert_details(self) -> DataFrame:
        """Return each alert's unrounded values and, for batch checks, the day's chart data."""
        return read_all_files(
            self.spark, f"{self.path}/alert_details", ALERT_DETAILS_SCHEMA
        )

    def add_alert_details(self, details_df: DataFrame) -> None:
        """Insert alert details, skipping alerts that already have them."""
        self._append_new(details_df, "alert_details", ALERT_DETAILS_SCHEMA)

    @property
    def report_charts(self) -> DayPartitionedTable:
        """The table of daily report chart data, partitioned by report date."""
        path = f"{self.path}/report_charts"
        sort_columns = ("panel", "day", "series")
        return DayPartitionedTable(
            self.spark, path, REPORT_CHARTS_SCHEMA, "report_date", True, sort_columns
        )

    def _append_new(
        self, df: DataFrame, table_name: str, table_schema: StructType
    ) -> None:
        """Append the rows whose ``notice_key`` is not already in the table.

        A retry skips any rows that an interrupted append committed. Uncommitted output must stay
        invisible, so each append writes to its own directory: in a shared one, Hadoop would commit
        the interrupted job's completed tasks along with the retry's.
        """
        key_index_df = self._stored_keys(table_name)
        with ExitStack() as cache_stack:
            new_df = cache_stack.enter_context(cached(df.to(table_schema)))
            if key_index_df is not None:
                (buckets,) = new_df.agg(F.collect_set(_key_bucket())).first()
                candidate_keys_df = key_index_df.filter(
                    f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
                )
                new_df = cache_stack.enter_context(
                    cached(new_df.join(candidate_keys_df, "notice_key", "left_anti"))
                )
            if not new_df.isEmpty():
                append_dir = f"append={uuid.uuid4()}"
                Folder(self.spark, f"{self.path}/{table_name}").write_note(
                    _LATEST_APPEND, append_dir
                )
                new_df.write.parquet(f"{self.path}/{table_name}/{append_dir}")

    def _stored_keys(self, table_name: str) -> DataFrame | None:
        """Update and return a table's hash-bucketed key index, or None if the table doesn't exist.

        The index is stored separately and compacted, so an append doesn't have to list or read
        earlier appends. Indexing the latest append is deferred until this call, when its set of
        committed files is final.
        """
        table_dir = Folder(self.spark, f"{self.path}/{table_name}")
        if not table_dir.holds("."):
            return None
        latest_append = table_dir.read_note(_LATEST_APPEND)
        new_keys_df = read_all_files(
            self.spark, f"{self.path}/{table_name}/{latest_append}", _KEY_INDEX_SCHEMA
        )
        key_index = AppendTable(
            self.spark, f"{self.path}/_keys/{table_name}", _KEY_INDEX_SCHEMA, merged={}
        )
        key_index.append(
            new_keys_df.withColumn("bucket", _key_bucket()), load_id=latest_append
        )
        return key_index.read_unmerged()


def _key_bucket() -> Column:
    return F.pmod(F.hash("notice_key"), F.lit(_NUM_KEY_BUCKETS))
