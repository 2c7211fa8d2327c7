"""Poisson bootstrap and random A/A splits, at a cost nearly independent of the user count.

Users with identical metric values are interchangeable. The Poisson(1) weights of m such users sum
to one Poisson(m) draw, and the number of them on one side of a 50/50 split is one Binomial(m, 1/2)
draw. Users are therefore grouped by their metric values, and each group needs one draw per
replicate, which gives exactly the same distribution as one draw per user.

Each group's RNG seed is derived from its values, so results are deterministic regardless of row
order, partitioning or task retries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.ratios import ctr
from feedgauge.operators.experiments import sum_likes_and_views
from feedgauge.operators.histograms import histogram
from feedgauge.operators.significance import Arms, welch_test_from_moments
from feedgauge.session import repartition_for_parallelism

REPLICATES = 2_000
REPLICATE_BINS = 50
SPLITS = 1_000
SEED = 42

# Each task returns a full set of replicates, so more tasks than this would only add to the shuffle.
_RESAMPLING_PARTITIONS = 64


def group_identical_users(users: DataFrame, columns: list[str], seed: int) -> DataFrame:
    """Count users per distinct combination of ``columns``.

    Returns ``(*columns, users, stream)``, where ``stream`` is the group's RNG seed.
    """
    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)
    counts = (
        users.groupBy(*columns)
        .agg(F.count("*").alias("users"))
        .withColumn("stream", group_seed)
    )
    return repartition_for_parallelism(
        counts, "stream", max_tasks=_RESAMPLING_PARTITIONS
    ).sortWithinPartitions("stream")


def _iter_rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def poisson_bootstrap(
    users: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute pooled ``ctr`` per arm and ``replicate``, resampling users by Poisson(1) weights."""

    def compute_weighted_sums(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        sums = defaultdict(lambda: np.zeros((replicates, 2), np.int64))
        for arm, likes, views, count, group_seed in _iter_rows(batches):
            weights = np.random.default_rng(group_seed).poisson(count, replicates)
            sums[arm] += np.outer(weights, (likes, views))
        for arm, totals in sums.items():
            yield pd.DataFrame(totals, columns=["likes", "views"]).assign(
                exp_group=arm, replicate=np.arange(1, replicates + 1)
            )

    return (
        group_identical_users(users, ["exp_group", "likes", "views"], seed)
        .mapInPandas(
            compute_weighted_sums,
            "likes long, views long, exp_group int, replicate int",
        )
        .groupBy("exp_group", "replicate")
        .agg(*sum_likes_and_views())
        .select("exp_group", "replicate", ctr().alias("ctr"))
    )


def replicate_differences(replicates: DataFrame, arms: Arms) -> DataFrame:
    """Pivot the arms' CTRs into columns: ``(replicate, arm_1, arm_2, difference)``."""
    rates = (
        F.max(F.when(F.col("exp_group") == arm, F.col("ctr"))).alias(f"arm_{number}")
        for number, arm in enumerate(arms, start=1)
    )
    pivoted = replicates.groupBy("replicate").agg(*rates)
    return pivoted.withColumn("difference", F.col("arm_1") - F.col("arm_2"))


def difference_interval(
    users: DataFrame, differences: DataFrame, arms: Arms, confidence: float = 0.95
) -> DataFrame:
    """Return one row: the ``observed`` pooled CTR difference and bootstrap percentile interval."""

    def pooled_ctr(arm: int) -> Column:
        in_arm = F.col("exp_group") == arm
        likes, views = (
            F.sum(F.when(in_arm, F.col(name))) for name in ("likes", "views")
        )
        return F.try_divide(likes, views)

    observed = users.agg((pooled_ctr(arms[0]) - pooled_ctr(arms[1])).alias("observed"))
    tail = (1 - confidence) / 2
    levels = {"low": tail, "middle": 0.5, "high": 1 - tail}
    return differences.unionByName(observed, allowMissingColumns=True).agg(
        F.max("observed").alias("observed"),
        F.count("difference").alias("replicates"),
        *(
            F.percentile("difference", level).alias(name)
            for name, level in levels.items()
        ),
        F.avg((F.col("difference") > 0).cast("int")).alias("share_positive"),
    )


def bootstrap_histograms(
    differences: DataFrame, bins: int = REPLICATE_BINS
) -> DataFrame:
    """Build histograms of the output of ``replicate_differences``.

    The arms share the same bins, and their difference is binned separately.
    """
    values = differences.unpivot(
        [], ["arm_1", "arm_2", "difference"], "series", "value"
    )
    flagged = values.withColumn("is_arm", F.col("series") != "difference")
    arm_bins = F.when(F.col("is_arm"), bins)
    counts = histogram(flagged, "value", "is_arm", "series", arm_bins, keep_empty=True)
    return counts.drop("is_arm").withColumnRenamed("count", "replicates")


def simulate_aa_tests(
    users: DataFrame, value: str, splits: int = SPLITS, seed: int = SEED
) -> DataFrame:
    """Run Welch's test on each of ``splits`` random 50/50 splits of the same users.

    The two sides differ only by chance, so the share of significant p-values estimates the false
    positive rate.
    """
    sum_cols = ["n", "total", "squares", "distinct_values"]

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, len(sum_cols), splits))
        for x, count, group_seed in _iter_rows(batches):
            n1 = np.random.default_rng(group_seed).binomial(count, 0.5, splits)
            for side_sums, n in zip(sums, (n1, count - n1)):
                side_sums += (n, n * x, n * x**2, n > 0)
        for number, side_sums in enumerate(sums, start=1):
            yield pd.DataFrame(side_sums.T, columns=sum_cols).assign(
                side=number, split=np.arange(1, splits + 1)
            )

    def side_moments(side: int) -> list[Column]:
        n, total, squares, distinct = (
            F.sum(F.when(F.col("side") == side, F.col(c))) for c in sum_cols
        )
        mean = F.try_divide(total, n)
        sq_dev = F.when(
            distinct > 1, F.greatest(squares - total * mean, F.lit(0))
        ).otherwise(0)
        return [
            n.cast("long").alias(f"n{side}"),
            mean.alias(f"mean{side}"),
            F.when(n > 1, sq_dev / (n - 1)).alias(f"variance{side}"),
        ]

    sums_schema = ", ".join(f"{name} double" for name in sum_cols)
    moments = (
        group_identical_users(users.where(F.col(value).isNotNull()), [value], seed)
        .mapInPandas(compute_partial_sums, f"{sums_schema}, side int, split int")
        .groupBy("split")
        .agg(*side_moments(1), *side_moments(2))
    )
    split_ids = users.sparkSession.range(1, splits + 1).select(
        F.col("id").cast("int").alias("split")
    )
    all_splits = split_ids.join(moments, "split", "left").fillna(0, ["n1", "n2"])
    return welch_test_from_moments(all_splits, ["split"])
