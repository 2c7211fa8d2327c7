"""Append-only, merge-on-read tables that write each load as a new part, so cost scales with load size."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.sources.folders import Folder

PARTS_PER_COMPACTION = 16


@dataclass(frozen=True)
class AppendTable:
    """A merge-on-read table that aggregates the ``merged`` columns, keyed by all other columns.

    ``merged`` maps each column to an aggregate function, such as 'sum' or 'max'. Every ``fan_in``
    parts of the same generation are compacted into one, which keeps the part count low and write
    amplification logarithmic. Parts are sorted by their first column to enable data skipping on it.
    Each load writes a manifest listing the current parts; superseded parts are not deleted.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merged: Mapping[str, str]
    fan_in: int = PARTS_PER_COMPACTION

    def read(self) -> DataFrame:
        """Read the table, merged to one row per key."""
        return self.merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        """Read the stored rows without merging. A key can appear once per part."""
        return self._read_parts(self._latest()[1]["parts"])

    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. Any extra columns are treated as part of the key."""
        if not self.merged:
            return df.distinct()
        keys = [name for name in df.columns if name not in self.merged]
        agg_exprs = (
            F.call_function(agg_func, name).alias(name)
            for name, agg_func in self.merged.items()
        )
        return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append a load atomically. Retrying the latest ``load_id`` is a no-op."""
        next_version, manifest = self._latest()
        if manifest["load_id"] == load_id:
            return
        parts = [*manifest["parts"], self._write_part(df, generation=0)]
        while (
            len(tail := parts[-self.fan_in :]) == self.fan_in
            and tail[0][0] == tail[-1][0]
        ):
            compacted_df = self.merge(self._read_parts(tail)).repartitionByRange(
                *self.schema.names
            )
            parts[-self.fan_in :] = [self._write_part(compacted_df, tail[0][0] + 1)]
        self._folder.write_note(
            f"_loads/{next_version}", json.dumps({"load_id": load_id, "parts": parts})
        )

    def _write_part(self, df: DataFrame, generation: int) -> tuple[int, str]:
        name = f"part-{generation}-{uuid.uuid4().hex}"
        typed_df = df.select(*self.schema.names).to(self.schema)
        typed_df.sortWithinPartitions(self.schema.names[0]).write.parquet(
            f"{self.path}/{name}"
        )
        return generation, name

    def _read_parts(self, parts: Sequence[tuple[int, str]]) -> DataFrame:
        paths = [f"{self.path}/{name}" for _, name in parts]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _latest(self) -> tuple[int, dict]:
        """Return the manifest count and the latest valid manifest, without listing the directory."""

        def is_missing(version: int) -> bool:
            return not self._folder.holds(f"_loads/{version}")

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        manifest_count = bisect_left(range(upper_bound), True, key=is_missing)
        for version in reversed(range(manifest_count)):
            try:
                return manifest_count, json.loads(
                    self._folder.read_note(f"_loads/{version}")
                )
            except json.JSONDecodeError:
                continue
        return manifest_count, {"load_id": None, "parts": []}

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)
