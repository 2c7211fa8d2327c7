"""Histograms with equal-width bins shared across series, so that the series can be overlaid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.joins import null_safe_join
from feedgauge.operators.ranks import exact_quantiles

# Treat values this close below a bin edge as on the edge. Rates often fall exactly on one, apart
# from floating-point error.
EDGE_TOLERANCE = 1e-12

_MAX_INT32 = 2**31 - 1


def histogram(
    df: DataFrame,
    value_col: str,
    chart_col: str,
    series_col: str,
    bins: int | Column | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Count values per bin as ``(chart_col, series_col, bin, low, high, count)``.

    Bins are numbered from 1 and span the values of all series in a chart; a zero range gives one
    bin. ``bins`` is the bin count, or an expression over ``chart_col``. Where it is null, the
    larger of the Sturges and Freedman-Diaconis estimates is used. ``chart_col`` must have low
    cardinality, because one row per chart is broadcast.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(chart_col, series_col, value_col)
        .count()
    )
    scales = _scales(value_counts, value_col, chart_col, bins)
    start = F.col("start")
    stop = F.col("stop")
    bin_number = F.col("bin")
    width = (stop - start) / F.col("bins")
    bin_index = F.floor(F.try_divide(F.col(value_col) - start + EDGE_TOLERANCE, width))
    counts = (
        null_safe_join(value_counts, F.broadcast(scales), [chart_col])
        .withColumn("bin", (F.least(bin_index, F.col("bins") - 1) + 1).cast("int"))
        .groupBy(chart_col, series_col, "start", "stop", "bins", "bin")
        .agg(F.sum("count").alias("count"))
    )
    if keep_empty:
        counts = _with_empty_bins(counts, chart_col, series_col)
    low = start + (bin_number - 1) * width
    high = F.when(bin_number == F.col("bins"), stop).otherwise(
        start + bin_number * width
    )
    return counts.select(
        chart_col, series_col, "bin", low.alias("low"), high.alias("high"), "count"
    )


def _scales(
    value_counts: DataFrame, value_col: str, chart_col: str, bins: int | Column | None
) -> DataFrame:
    """Compute each chart's ``start``, ``stop`` and number of ``bins``."""
    if isinstance(bins, int):
        ranges = value_counts.groupBy(chart_col).agg(
            F.min(value_col).alias("start"), F.max(value_col).alias("stop")
        )
        requested_bins = F.lit(bins)
    else:
        quantiles = {
            "start": 0,
            "lower_quartile": 0.25,
            "upper_quartile": 0.75,
            "stop": 1,
        }
        ranges = exact_quantiles(
            value_counts, value_col, quantiles, [chart_col], weight="count"
        )
        requested_bins = F.coalesce(F.lit(bins), _auto_bin_count())
    num_bins = F.when(F.col("start") < F.col("stop"), requested_bins).otherwise(1)
    overflow_error = F.raise_error(
        "the values are too spread out for automatic bins; give their number"
    )
    num_bins = F.when(num_bins > _MAX_INT32, overflow_error).otherwise(num_bins)
    return ranges.select(chart_col, "start", "stop", num_bins.cast("int").alias("bins"))


def _auto_bin_count() -> Column:
    # The bit length of n - 1 is ceil(log2(n)); a floating-point log can overshoot at powers of two.
    sturges = F.length(F.bin(F.col("n") - 1)) + 1
    freedman_diaconis = F.try_divide(
        (F.col("stop") - F.col("start")) * F.cbrt("n"),
        2 * (F.col("upper_quartile") - F.col("lower_quartile")),
    )
    return F.greatest(sturges, F.ceil(freedman_diaconis))


def _with_empty_bins(counts: DataFrame, chart_col: str, series_col: str) -> DataFrame:
    """Add zero-count rows for the missing bins before each non-empty bin and after the last one."""
    series_window = Window.partitionBy(chart_col, series_col).orderBy("bin")
    first_bin = F.lag("bin", default=0).over(series_window) + 1
    last_bin = F.when(
        F.lead("bin").over(series_window).isNull(), F.col("bins")
    ).otherwise(F.col("bin"))
    return (
        counts.withColumns(
            {"filled_bin": F.col("bin"), "run": F.sequence(first_bin, last_bin)}
        )
        .withColumn("bin", F.explode("run"))
        .withColumn(
            "count", F.col("count") * (F.col("bin") == F.col("filled_bin")).cast("int")
        )
    )
