"""Exact ranks and quantiles of samples too large to sort in one task.

Rows are first counted per distinct value. Values are then bucketed into fixed log-scale ranges,
256 per power of two. Cumulative counts are computed within each range in parallel, and only the
range totals are sorted in a single partition. There are about a million possible ranges, and a few
thousand cover every click-through rate, regardless of the number of users.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.statistics import interpolate
from feedgauge.operators.joins import null_safe_join

RANGES_PER_OCTAVE = 256
TIE_SALTS = 256

# The smallest positive double is 2^-1074, so adding this makes every base-2 logarithm positive.
_OCTAVES_BELOW_ONE = 1075


def value_range_id(value: str) -> Column:
    """Return the ID of the log-scale range containing a value. IDs preserve value order."""
    range_index = F.rint(
        (F.log2(F.abs(value)) + _OCTAVES_BELOW_ONE) * RANGES_PER_OCTAVE
    )
    return F.when(F.col(value) == 0, 0.0).otherwise(F.signum(value) * range_index)


def positions(counts: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the ``below``, ``tied`` and group ``total`` row counts to each value's ``count``."""
    bucketed = counts.withColumn("value_range", value_range_id(value))
    window = Window.partitionBy(*by)
    offsets = (
        bucketed.groupBy(*by, "value_range")
        .agg(F.sum("count").alias("size"))
        .select(
            *by,
            "value_range",
            (F.sum("size").over(window.orderBy("value_range")) - F.col("size")).alias(
                "offset"
            ),
            F.sum("size").over(window).alias("total"),
        )
    )
    range_window = Window.partitionBy(*by, "value_range").orderBy(value)
    tied = F.sum("count").over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranked = bucketed.withColumns(
        {"tied": tied, "below": F.sum("count").over(range_window) - tied}
    )
    return (
        null_safe_join(ranked, offsets, [*by, "value_range"])
        .withColumn("below", F.col("below") + F.col("offset"))
        .drop("value_range", "offset")
    )


def add_midranks(
    df: DataFrame, value: str, unit: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each non-null value's ``midrank`` within its group and its tie count, ``tied``.

    Values can be heavily skewed, for example when many rows have a rate of 0. The join key is
    salted by the ``unit`` column so that the join back to the rows spreads ties across tasks.
    """
    salt = F.pmod(F.xxhash64(unit), F.lit(TIE_SALTS))
    salted = df.filter(F.col(value).isNotNull()).withColumn("salt", salt)
    join_keys = [*by, value, "salt"]
    midrank = F.col("below") + (F.col("tied") + 1) / 2
    ranks = positions(salted.groupBy(*join_keys).count(), value, by).select(
        *join_keys, "tied", midrank.alias("midrank")
    )
    return null_safe_join(salted, ranks, join_keys).drop("salt")


def exact_quantiles(
    df: DataFrame,
    value: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's value count, ``n``, and its exact, linearly interpolated quantiles.

    ``levels`` maps output column names to quantile levels from 0 to 1. ``weight`` is an optional
    frequency weight column. Groups without values are omitted. Spark's built-in ``percentile``
    would hold all of a group's distinct values in one task's memory.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.sum(weight or F.lit(1)).alias("count"))
    )

    def quantile(level: float) -> Column:
        position = (F.col("total") - 1) * float(level)
        lower, upper = (
            F.max(F.when(F.col("below") <= index, F.col(value)))
            for index in (F.floor(position), F.ceil(position))
        )
        return interpolate(lower, upper, F.max(position))

    return (
        positions(counts, value, by)
        .groupBy(*by)
        .agg(
            F.max("total").alias("n"),
            *(quantile(q).alias(name) for name, q in levels.items()),
        )
    )


def estimate_percentiles(
    df: DataFrame,
    value: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles in a single pass, returning one row per group and ``percent``.

    The rank error is at most ``n / accuracy``.
    """
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], accuracy
    )
    groups = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return groups.select(*by, "n", F.explode(by_percent).alias("percent", value))
