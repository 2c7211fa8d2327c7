"""Helpers for staging tables and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedgauge.session import default_settings, new_scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_ALL_PARTITIONS = 1 << 30


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared scratch directory and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. Unlike
    a checkpoint, it is compressed, supports column pruning and gives the planner size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_FAST_ZSTD_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the join keys, splitting hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle, but the aggregate
    is already partitioned by the keys. A no-op coalesce hides that partitioning from the planner.
    """
    return df.join(agg_df.coalesce(_ALL_PARTITIONS), keys, how)
