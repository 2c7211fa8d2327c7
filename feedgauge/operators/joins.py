"""Join and union helpers that treat null as a valid key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the join keys from the left side."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def add_group_placeholders(
    df: DataFrame, key: str, values: Iterable[object]
) -> DataFrame:
    """Append an otherwise null row per value of ``key``, so empty groups appear in aggregations."""
    placeholders = df.sparkSession.tvf.explode(F.lit(list(values))).toDF(key)
    return df.unionByName(placeholders, allowMissingColumns=True)
