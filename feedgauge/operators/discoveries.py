"""Multiple testing correction by controlling the false discovery rate (FDR)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.ranks import positions, value_range_id
from feedgauge.operators.significance import SIGNIFICANCE_LEVEL
from feedgauge.session import materialize


def with_q_values(tests: DataFrame, fdr: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Add the Benjamini-Hochberg (1995) ``q_value`` for each ``p_value``.

    ``is_discovery`` is true if the q-value is below ``fdr``. Tests with a null p-value get nulls in
    both columns and are excluded from the correction. As with ranks, only one row per value range
    (here its minimum) is sorted in a single partition.
    """
    tests = materialize(tests)
    ranked = positions(
        tests.dropna(subset="p_value").groupBy("p_value").count(), "p_value"
    )
    scaled_p_value = (
        F.col("total") * F.col("p_value") / (F.col("below") + F.col("tied"))
    )
    bucketed = ranked.select(
        "p_value",
        value_range_id("p_value").alias("range"),
        scaled_p_value.alias("scaled"),
    )
    higher_ranges = Window.orderBy(F.desc("range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    higher_range_minima = (
        bucketed.groupBy("range")
        .agg(F.min("scaled").alias("least"))
        .select("range", F.min("least").over(higher_ranges).alias("beyond"))
    )
    running_min = F.min("scaled").over(
        Window.partitionBy("range").orderBy(F.desc("p_value"))
    )
    q_value = F.least(running_min, "beyond").alias("q_value")
    q_values = bucketed.join(higher_range_minima, "range").select("p_value", q_value)
    is_discovery = (F.col("q_value") < fdr).alias("is_discovery")
    return tests.join(q_values, "p_value", "left").select(
        *tests.columns, "q_value", is_discovery
    )
