"""Additional treatment effect estimators for CTR. Each reports the first arm minus the second."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.ratios import snap_to_zero
from feedgauge.functions.statistics import normal_two_sided_p_value, sample_variance
from feedgauge.operators.experiments import unpivot_samples
from feedgauge.operators.joins import add_group_placeholders
from feedgauge.operators.ranks import exact_quantiles
from feedgauge.operators.significance import Arms, welch_test
from feedgauge.session import materialize


def pooled_ctr_test(
    users: DataFrame, arms: Arms, confidence: float = 0.95
) -> DataFrame:
    """Return one row with the pooled CTR difference, its confidence interval and its p-value.

    Uses the delta method, the closed-form counterpart of the bootstrap. It treats users, not views,
    as the independent units, and is valid if no single user has a large share of an arm's views.
    """

    def build_arm_aggregates(arm_number: int, arm: int) -> list[Column]:
        likes, views = (
            F.when(F.col("exp_group") == arm, F.col(c)) for c in ("likes", "views")
        )
        n = F.count(views)
        ctr = F.try_divide(F.sum(likes), F.sum(views))
        # The variance of likes - ctr * views, which is 0 if all users have the same CTR.
        residual_variance = (
            F.var_samp(likes)
            - 2 * ctr * F.covar_samp(likes, views)
            + ctr**2 * F.var_samp(views)
        )
        variance = F.try_divide(
            snap_to_zero(F.abs(residual_variance), 1e-9), n * F.avg(views) ** 2
        )
        return [
            n.alias(f"n{arm_number}"),
            ctr.alias(f"ctr{arm_number}"),
            variance.alias(f"v{arm_number}"),
        ]

    difference = F.col("ctr1") - F.col("ctr2")
    std_error = F.sqrt(F.col("v1") + F.col("v2"))
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * std_error
    return users.agg(
        *build_arm_aggregates(1, arms[0]), *build_arm_aggregates(2, arms[1])
    ).select(
        "n1",
        "n2",
        "ctr1",
        "ctr2",
        difference.alias("difference"),
        (difference - margin).alias("low"),
        (difference + margin).alias("high"),
        normal_two_sided_p_value(F.try_divide(F.abs(difference), std_error)).alias(
            "p_value"
        ),
    )


def cuped_ctr_test(users: DataFrame, covariate: str, arms: Arms) -> DataFrame:
    """Run Welch's t-test on ``ctr`` and on the covariate-adjusted ``adjusted_ctr``.

    Uses CUPED (Deng, Xu, Kohavi and Walker, 2013). A pre-experiment covariate is unaffected by the
    treatment, so regressing it out reduces variance without biasing the effect. Users with a null
    covariate keep their unadjusted CTR.
    """
    users = materialize(users.filter(F.col("ctr").isNotNull()))
    slope = F.try_divide(F.covar_samp("ctr", covariate), sample_variance(covariate))
    slope, covariate_mean = (
        F.lit(value) for value in users.agg(slope, F.avg(covariate)).first()
    )
    adjustment = F.coalesce(slope * (F.col(covariate) - covariate_mean), F.lit(0.0))
    adjusted = users.withColumn("adjusted_ctr", F.col("ctr") - adjustment)
    metrics = ("ctr", "adjusted_ctr")
    samples = add_group_placeholders(
        unpivot_samples(adjusted, *metrics), "metric", metrics
    )
    return welch_test(samples, "value", arms, ["metric"])


def quantile_treatment_effects(
    users: DataFrame, arms: Arms, percentiles: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Return both arms' exact ``ctr`` percentiles as ``(percent, ctr1, ctr2, difference)``.

    A treatment that helps some users and hurts others can leave the mean unchanged while moving
    the low and high percentiles in opposite directions.
    """
    quantiles = {str(percentile): percentile / 100 for percentile in percentiles}
    ctr_cols = (
        F.max(F.when(F.col("exp_group") == arm, F.col("ctr"))).alias(f"ctr{arm_number}")
        for arm_number, arm in enumerate(arms, start=1)
    )
    return (
        exact_quantiles(users, "ctr", quantiles, ["exp_group"])
        .unpivot("exp_group", list(quantiles), "percent", "ctr")
        .groupBy(F.col("percent").cast("int").alias("percent"))
        .agg(*ctr_cols)
        .withColumn("difference", F.col("ctr1") - F.col("ctr2"))
    )
