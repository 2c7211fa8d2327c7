"""Two-sided tests of the difference between two arms, for any number of groups at once.

Samples are rows with an ``exp_group`` and a value. Null values are ignored, but a group with only
nulls still produces a result row. Results number the arms 1 and 2, in the order given. The
optional ``weight`` column holds frequency weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column
from feedgauge.functions.ratios import snap_to_zero
from feedgauge.functions.statistics import (
    normal_two_sided_p_value,
    sample_mean,
    sample_variance,
    t_two_sided_p_value,
)
from feedgauge.operators.ranks import value_range_id

Arms = tuple[int, int]

SIGNIFICANCE_LEVEL = 0.05


def arm_moments(value: ColumnOrName, arms: Arms) -> list[Column]:
    """Return aggregate expressions for ``n1, mean1, variance1, n2, mean2, variance2``."""
    moments = []
    for number, arm in enumerate(arms, start=1):
        arm_value = F.when(F.col("exp_group") == arm, as_column(value).cast("double"))
        moments += [
            F.count(arm_value).alias(f"n{number}"),
            sample_mean(arm_value).alias(f"mean{number}"),
            sample_variance(arm_value).alias(f"variance{number}"),
        ]
    return moments


def _weighted_moments(value: str, weight: str, arms: Arms) -> list[Column]:
    moments = []
    for number, arm in enumerate(arms, start=1):
        arm_value = F.when(F.col("exp_group") == arm, F.col(value).cast("double"))
        n = _count_in_arm(value, arm, weight)
        total = F.sum(F.col(weight) * arm_value)
        sq_dev = F.sum(F.col(weight) * arm_value * arm_value) - F.try_divide(
            total * total, n
        )
        sq_dev = F.when(
            F.min(arm_value) < F.max(arm_value), F.greatest(sq_dev, F.lit(0))
        ).otherwise(0)
        moments += [
            n.alias(f"n{number}"),
            F.try_divide(total, n).alias(f"mean{number}"),
            F.when(n > 1, sq_dev / (n - 1)).alias(f"variance{number}"),
        ]
    return moments


def _count_in_arm(value: str, arm: int, weight: str | None) -> Column:
    is_included = (F.col("exp_group") == arm) & F.col(value).isNotNull()
    return F.sum(F.when(is_included, F.col(weight) if weight else 1).otherwise(0))


def variances_of_means() -> tuple[Column, Column]:
    """Return the variance of each arm's mean, using the columns from ``arm_moments``."""
    return F.try_divide("variance1", "n1"), F.try_divide("variance2", "n2")


def welch_test_from_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Welch's test on each row of ``arm_moments`` aggregates; see ``welch_test``."""
    mean_var1, mean_var2 = variances_of_means()
    t = F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(mean_var1 + mean_var2))
    dof = F.try_divide(
        (mean_var1 + mean_var2) ** 2,
        F.try_divide(mean_var1**2, F.col("n1") - 1)
        + F.try_divide(mean_var2**2, F.col("n2") - 1),
    )
    results = moments.select(
        *by,
        "n1",
        "n2",
        "mean1",
        "mean2",
        snap_to_zero(t, 1e-9).alias("t"),
        dof.alias("df"),
    )
    return results.withColumn("p_value", t_two_sided_p_value(F.col("t"), F.col("df")))


def welch_test(
    samples: DataFrame,
    value: str,
    arms: Arms,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Run Welch's unequal-variance t-test: ``(*by, n1, n2, mean1, mean2, t, df, p_value)``.

    The last three are null if an arm has fewer than two values or both arms have zero variance.
    """
    moments = (
        _weighted_moments(value, weight, arms) if weight else arm_moments(value, arms)
    )
    return welch_test_from_moments(samples.groupBy(*by).agg(*moments), by)


def mann_whitney_test(
    samples: DataFrame,
    value: str,
    arms: Arms,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Run the Mann-Whitney U test on exact ranks: ``(*by, n1, n2, u, z, p_value)``.

    ``u`` is the first arm's U statistic. The p-value uses the normal approximation with tie and
    continuity corrections. The last three are null if an arm has no values or all values are tied.
    """
    n1 = F.col("n1").cast("double")
    n2 = F.col("n2").cast("double")
    n = n1 + n2
    variance = n1 * n2 / 12 * (n + 1 - F.try_divide("tie_term", n * (n - 1)))
    u = F.when((n1 * n2 > 0) & (F.col("distinct_values") > 1), F.col("wins"))
    z = F.try_divide(F.abs(u - n1 * n2 / 2) - 0.5, F.sqrt(variance))
    u_stats = _compute_u_statistic(samples, value, arms, by, weight)
    results = u_stats.select(*by, "n1", "n2", u.alias("u"), z.alias("z"))
    return results.withColumn("p_value", normal_two_sided_p_value(F.col("z")))


def _compute_u_statistic(
    samples: DataFrame, value: str, arms: Arms, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Compute U as ``wins``: the pairs where the first arm's value is larger, ties counting 0.5.

    Avoids both a cross join and ranking individual rows. U is accumulated over the distinct values
    within each value range, and then across the ranges.
    """
    n1, n2 = F.col("n1"), F.col("n2")

    def accumulate_u(partition_cols: Sequence[str], order_col: str) -> Column:
        n2_below = (
            F.sum(n2).over(Window.partitionBy(*partition_cols).orderBy(order_col)) - n2
        )
        return F.col("wins") + n1.cast("double") * n2_below

    counts = (
        _count_in_arm(value, arm, weight).alias(f"n{number}")
        for number, arm in enumerate(arms, start=1)
    )
    tie_count = (n1 + n2).cast("double")
    terms = {
        "wins": n1 * (n2 / 2),
        "tie_term": tie_count**3 - tie_count,
        "distinct_values": (tie_count > 0).cast("long"),
    }
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n1", "n2", *terms)
    ]
    return (
        samples.groupBy(*by, value)
        .agg(*counts)
        .withColumns({"value_range": value_range_id(value), **terms})
        .withColumn("wins", accumulate_u([*by, "value_range"], value))
        .groupBy(*by, "value_range")
        .agg(*totals)
        .withColumn("wins", accumulate_u(by, "value_range"))
        .groupBy(*by)
        .agg(*totals)
    )


def build_scorecard(
    samples: DataFrame,
    value: str,
    arms: Arms,
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
    weight: str | None = None,
) -> DataFrame:
    """Run the Welch and Mann-Whitney tests and flag the results significant at ``alpha``.

    Returns ``(*by, test, n1, n2, statistic, p_value, significant)``.
    """

    def summarize(results: DataFrame, test_name: str, statistic_col: str) -> DataFrame:
        return results.select(
            *by,
            F.lit(test_name).alias("test"),
            "n1",
            "n2",
            F.col(statistic_col).alias("statistic"),
            "p_value",
            (F.col("p_value") < alpha).alias("significant"),
        )

    return summarize(
        welch_test(samples, value, arms, by, weight), "welch", "t"
    ).unionByName(
        summarize(
            mann_whitney_test(samples, value, arms, by, weight), "mann_whitney", "u"
        )
    )
