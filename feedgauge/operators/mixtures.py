"""Gaussian mixture fitting and two-means clustering for bimodal distributions.

These arise when, for example, a treatment helps some users and hurts others. Both methods are
iterative. Each iteration is one Spark aggregation over the distinct values and their counts, and
returns a single row of sums.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.session import materialize

# Standard deviation floor. Stops a component from collapsing onto one frequent value, such as 0.
MIN_SD = 0.01

# Treat values this close above a threshold as equal to it, to allow for floating-point error.
SPLIT_TOLERANCE = 1e-12


class GaussianComponent(NamedTuple):
    """A normal distribution and its weight in a mixture."""

    weight: float
    mean: float
    sd: float

    def log_density(self, x: Column) -> Column:
        """Return the log of the weighted density at ``x``."""
        log_scale = math.log(self.weight / (self.sd * math.sqrt(2 * math.pi)))
        return log_scale - ((x - self.mean) / self.sd) ** 2 / 2


def _value_counts(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct non-null value ``x`` with its ``count``."""
    return materialize(
        df.select(F.col(value_col).alias("x")).dropna().groupBy("x").count()
    )


def _weighted_mean(column: Column, membership: Column | float = 1.0) -> Column:
    """Average ``column`` over ``_value_counts`` rows, weighted by ``count * membership``."""
    weight = F.col("count") * membership
    return F.try_divide(F.sum(weight * column), F.sum(weight))


def fit_gaussian_mixture(
    df: DataFrame, value_col: str, min_sd: float = MIN_SD, tolerance: float = 1e-5
) -> DataFrame:
    """Fit two Gaussian components: ``(component, users, weight, mean, sd, log_likelihood)``.

    Expectation-maximisation (EM) is initialised by splitting the values at the mean, and stops when
    an iteration improves the mean log-likelihood by less than ``tolerance``. Component 1 has the
    lower mean. The result is empty if there are fewer than two distinct values.
    """
    value_counts = _value_counts(df, value_col)
    x = F.col("x")
    num_users, mean, min_value, max_value = value_counts.agg(
        F.sum("count"), _weighted_mean(x), F.min(x), F.max(x)
    ).first()
    components, log_likelihood = [], None
    if min_value != max_value:
        # Clamp the mean so floating-point error can't push it out of range and leave a side empty.
        threshold = min(max(mean, min_value), math.nextafter(max_value, min_value))
        initial_components, _ = _m_step(
            value_counts, (x > threshold).cast("double"), F.lit(0.0), min_sd
        )
        components, log_likelihood = _run_em(
            value_counts, initial_components, min_sd, tolerance
        )
    params = F.lit(
        [list(component) for component in sorted(components, key=lambda c: c.mean)]
    )
    return df.sparkSession.tvf.posexplode(params.cast("array<array<double>>")).select(
        (F.col("pos") + 1).alias("component"),
        F.lit(num_users).cast("long").alias("users"),
        *(
            F.col("col")[index].alias(name)
            for index, name in enumerate(GaussianComponent._fields)
        ),
        F.lit(log_likelihood).cast("double").alias("log_likelihood"),
    )


def _run_em(
    value_counts: DataFrame,
    components: list[GaussianComponent],
    min_sd: float,
    tolerance: float,
) -> tuple[list[GaussianComponent], float]:
    """Run EM to convergence and return the components and their mean log-likelihood.

    The loop terminates because the likelihood rises with each iteration and ``min_sd`` bounds it.
    """
    prev_log_likelihood = -math.inf
    while True:
        log_p1, log_p2 = (component.log_density(F.col("x")) for component in components)
        log_density = F.greatest(log_p1, log_p2) + F.log1p(
            F.exp(-F.abs(log_p1 - log_p2))
        )
        updated, log_likelihood = _m_step(
            value_counts, 1 / (1 + F.exp(log_p1 - log_p2)), log_density, min_sd
        )
        if (
            math.isnan(log_likelihood)
            or log_likelihood - prev_log_likelihood < tolerance
        ):
            return components, log_likelihood
        components, prev_log_likelihood = updated, log_likelihood


def _m_step(
    value_counts: DataFrame, responsibility: Column, log_density: Column, min_sd: float
) -> tuple[list[GaussianComponent], float]:
    """Re-estimate both components and return them with the mean ``log_density``.

    ``responsibility`` is the probability that a value belongs to the second component.
    """
    weighted = value_counts.withColumns(
        {"share": responsibility, "log_density": log_density}
    )
    x, resp = F.col("x"), F.col("share")
    moment_aggs = (
        F.array(_weighted_mean(r), _weighted_mean(x, r), _weighted_mean(x * x, r))
        for r in (1 - resp, resp)
    )
    *moments, log_likelihood = weighted.agg(
        *moment_aggs, _weighted_mean(F.col("log_density"))
    ).first()
    components = [
        GaussianComponent(
            weight, mean, math.sqrt(max(second_moment - mean**2, min_sd**2))
        )
        for weight, mean, second_moment in moments
    ]
    return components, log_likelihood


def assign_two_means_clusters(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``subgroup`` ('low' or 'high') and ``subgroup_mean``, dropping rows without a value.

    Uses k-means with k=2. The threshold starts at the mean and moves to the midpoint of the cluster
    means until the assignments stop changing. If all values are equal, every row is 'low'.
    """
    df = materialize(df.dropna(subset=value_col))
    threshold, low_mean, high_mean = _fit_two_means(_value_counts(df, value_col))
    is_high = F.col(value_col) - threshold > SPLIT_TOLERANCE
    return df.withColumns(
        {
            "subgroup": F.when(is_high, "high").otherwise("low"),
            "subgroup_mean": F.when(is_high, high_mean)
            .otherwise(low_mean)
            .cast("double"),
        }
    )


def _fit_two_means(value_counts: DataFrame) -> tuple[float, float | None, float | None]:
    """Return the converged threshold and the cluster means below and above it."""
    x = F.col("x")
    threshold = value_counts.agg(_weighted_mean(x)).first()[0] or 0.0
    seen_sizes = set()
    while True:
        is_high = (x - threshold > SPLIT_TOLERANCE).cast("long")
        high_size, *means = value_counts.agg(
            F.sum(is_high), _weighted_mean(x, 1 - is_high), _weighted_mean(x, is_high)
        ).first()
        if high_size in seen_sizes or None in means:
            return threshold, *means
        seen_sizes.add(high_size)
        threshold = sum(means) / 2
