"""Plain Parquet tables partitioned by day, with retry-safe writes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.operators.joins import null_safe_join
from feedgauge.session import cached, repartition_for_parallelism
from feedgauge.sources.folders import Folder

MergeFunction = Callable[[DataFrame], DataFrame]

# Parquet readers ignore underscore-prefixed paths, so these can be stored in the table directory.
_BACKUP_DIR = "_rewrites/backup"
_LATEST_REWRITE_FILE = "_rewrites/latest.json"
_APPLIED_LOADS_DIR = "_rewrites/applied"

_OVERWRITE_MODE_OPTION = "partitionOverwriteMode"
_SMALL_DAY_WRITERS = 32
_SALTS_PER_DAY = 16


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by the date column ``day``. Concurrent writers are not supported.

    Set ``small_days`` for aggregate tables that are small enough for one file per partition.
    Otherwise, large partitions are split across tasks and files according to their size. Rows
    within each file are sorted in ascending order by the ``order`` columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str
    small_days: bool = False
    order: Sequence[str] = ()

    def create(self) -> None:
        """Create an empty table if it does not exist. Writes also create it implicitly."""
        self._folder.create()

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as ``name``."""
        self.create()
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) "
            f"USING parquet PARTITIONED BY (`{self.day}`) LOCATION :path",
            args={"name": name, "path": self._folder.location},
        )
        self.spark.catalog.recoverPartitions(name)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing the files of other partitions.

        Partitions affected by an uncommitted rewrite are read in their pre-rewrite state.
        """
        uncommitted_days, backup_days = self._unfinished_rewrite()
        if not uncommitted_days:
            return self._read_folders(days)
        read_days = (
            self._days_with_folders() | backup_days if days is None else set(days)
        )
        return self._read_folders(read_days - uncommitted_days).union(
            self._backup.read(read_days & backup_days)
        )

    def _read_folders(self, days: Iterable[date] | None) -> DataFrame:
        existing_days = self._days_with_folders()
        read_days = existing_days if days is None else existing_days.intersection(days)
        if not read_days:
            return self.spark.read.schema(self.schema).parquet().limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        partition_paths = (f"{self.path}/{self.day}={day}" for day in sorted(read_days))
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def days_with_rows(self, days: Iterable[date]) -> set[date]:
        """Return the subset of ``days`` whose partitions are non-empty."""
        return collect_distinct_days(self.read(days), self.day)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions. Unlike the other writes, a retry creates duplicates."""
        self.recover()
        self._writer(df).parquet(self.path, mode="append")

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite each partition present in ``df`` and truncate any others listed in ``days``.

        Spark stages the new partitions and moves each into place as a unit, so an interrupted run
        leaves no partially written partition.
        """
        self.recover()
        self._replace(df, days)

    def rewrite_days(
        self, df: DataFrame, days: set[date], load_id: str | None = None
    ) -> None:
        """Atomically overwrite the ``days`` partitions with rows derived from their current data.

        The new rows cannot be recomputed once their source is overwritten, so the partitions are
        backed up first. If the run is interrupted, the next write restores them before it starts.
        """
        self.recover()
        load_id = load_id or uuid.uuid4().hex
        backup_days = days & self._days_with_folders()
        if backup_days:
            backup_writer = self.read(backup_days).write.partitionBy(self.day)
            backup_writer.option(_OVERWRITE_MODE_OPTION, "static").parquet(
                self._backup.path, mode="overwrite"
            )
        manifest = {
            "load_id": load_id,
            "days": sorted(days),
            "backed_up": sorted(backup_days),
        }
        self._folder.write_note(_LATEST_REWRITE_FILE, json.dumps(manifest, default=str))
        self._replace(df, days)
        self._folder.write_note(_applied_marker_path(load_id))

    def recover(self) -> None:
        """Roll back an interrupted rewrite, if there is one."""
        days, backup_days = self._unfinished_rewrite()
        if days:
            self._replace(self._backup.read(backup_days), days)
            self._folder.write_note(_LATEST_REWRITE_FILE)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_fn: MergeFunction | None = None,
        load_id: str | None = None,
    ) -> set[date]:
        """Upsert ``df``, which must have one row per key, and return the rewritten days.

        ``merge_fn`` receives the incoming rows with an extra ``stored`` struct (null for new keys)
        and returns their final values, which may move a row to another partition. By default,
        incoming values overwrite stored ones. An already applied ``load_id`` is skipped; if it was
        the latest, its days are returned again so that a retry can complete downstream steps.
        """
        self.create()
        self.recover()
        if load_id and self._folder.holds(_applied_marker_path(load_id)):
            latest_load_id, days, _ = self._latest_rewrite()
            return days if latest_load_id == load_id else set()
        with ExitStack() as stack:
            candidate_days = self._days_with_folders()
            if candidate_days and self.day in keys:
                candidate_days = collect_distinct_days(
                    stack.enter_context(cached(df)), self.day
                )
            changes_df = stack.enter_context(
                cached(self._changes(df, candidate_days, keys, merge_fn))
            )
            days = collect_distinct_days(changes_df, self.day, "previous_day")
            if days:
                unchanged_df = null_safe_join(
                    self.read(days), changes_df.select(*keys), keys, "left_anti"
                )
                self.rewrite_days(
                    unchanged_df.unionByName(changes_df.drop("previous_day")),
                    days,
                    load_id,
                )
            elif load_id:
                self._folder.write_note(_applied_marker_path(load_id))
        return days

    def _changes(
        self,
        df: DataFrame,
        candidate_days: set[date],
        keys: Sequence[str],
        merge_fn: MergeFunction | None,
    ) -> DataFrame:
        """Return the new or changed rows after merging, each with its previous partition date."""
        row_struct = F.struct(*self.schema.names)
        stored_df = self.read(candidate_days).select(*keys, row_struct.alias("stored"))
        joined_df = null_safe_join(df, stored_df, keys, "left")
        merged_df = merge_fn(joined_df) if merge_fn else joined_df
        return merged_df.filter(~row_struct.eqNullSafe(F.col("stored"))).select(
            *self.schema.names, F.col("stored")[self.day].alias("previous_day")
        )

    def _replace(self, df: DataFrame, days: Iterable[date]) -> None:
        stale_partitions = (
            f"{self.day}={day}" for day in self._days_with_folders().intersection(days)
        )
        files_before = {
            partition: self._folder.entries(partition) for partition in stale_partitions
        }
        self._writer(df).option(_OVERWRITE_MODE_OPTION, "dynamic").parquet(
            self.path, mode="overwrite"
        )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
        for partition, files in files_before.items():
            if self._folder.entries(partition) == files:
                self.read([]).drop(self.day).write.mode("overwrite").parquet(
                    f"{self.path}/{partition}"
                )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        typed_df = df.select(*self.schema.names).to(self.schema)
        if self.small_days:
            partitioned_df = repartition_for_parallelism(
                typed_df, self.day, max_tasks=_SMALL_DAY_WRITERS
            )
        else:
            partitioned_df = repartition_by_salted_day(
                typed_df, self.day, F.hash(*self.schema.names)
            )
        return partitioned_df.sortWithinPartitions(
            self.day, *self.order
        ).write.partitionBy(self.day)

    def _unfinished_rewrite(self) -> tuple[set[date], set[date]]:
        """Return the target days and backup days of an uncommitted rewrite, or empty sets if none."""
        load_id, days, backup_days = self._latest_rewrite()
        if days and not self._folder.holds(_applied_marker_path(load_id)):
            return days, backup_days
        return set(), set()

    def _latest_rewrite(self) -> tuple[str, set[date], set[date]]:
        """Return the load ID, target days and backup days. A partial manifest means no rewrite started."""
        try:
            manifest = json.loads(self._folder.read_note(_LATEST_REWRITE_FILE))
        except json.JSONDecodeError:
            return "", set(), set()
        days, backup_days = (
            set(map(date.fromisoformat, manifest[key])) for key in ("days", "backed_up")
        )
        return manifest["load_id"], days, backup_days

    def _days_with_folders(self) -> set[date]:
        partition_specs = (name.partition("=") for name in self._folder.entries())
        return {
            date.fromisoformat(day)
            for column, _, day in partition_specs
            if column == self.day
        }

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _backup(self) -> DayPartitionedTable:
        return replace(self, path=f"{self.path}/{_BACKUP_DIR}")


def repartition_by_salted_day(
    df: DataFrame, day_col: str, salt_expr: Column
) -> DataFrame:
    """Rebalance rows so that a day-partitioned write has evenly sized tasks and few output files.

    Each day is salted with the integer ``salt_expr`` so that a skewed day is spread across tasks.
    Adaptive query execution then coalesces small partitions and splits those that are still large.
    """
    salted_df = df.withColumn("salt", F.pmod(salt_expr, F.lit(_SALTS_PER_DAY)))
    return salted_df.hint("rebalance", day_col, "salt").drop("salt")


def collect_distinct_days(df: DataFrame, *columns: str) -> set[date]:
    """Collect the distinct dates in ``columns``. Dates are low-cardinality, so the result is small."""
    return set().union(*df.agg(*map(F.collect_set, columns)).collect()[0])


def _applied_marker_path(load_id: str) -> str:
    return f"{_APPLIED_LOADS_DIR}/load-{quote(load_id, safe='')}"
