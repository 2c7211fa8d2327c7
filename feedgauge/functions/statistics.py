"""Aggregates that are exact for constant samples, and tail probabilities for p-values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName

# Apache Commons Math ships with Spark, so its special functions run without a Python worker.
_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def sample_mean(value: ColumnOrName) -> Column:
    """Return the mean, clamped to [min, max] so that it is exact for a constant sample."""
    return F.greatest(F.min(value), F.least(F.avg(value), F.max(value)))


def sample_variance(value: ColumnOrName) -> Column:
    """Return the sample variance: exactly 0 if constant, and null for fewer than two values."""
    return F.var_samp(value) * (F.min(value) < F.max(value)).cast("int")


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between adjacent sorted values at a fractional ``position``."""
    return lower + (upper - lower) * (position - F.floor(position))


def sorted_quantile(values: ColumnOrName, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = (F.size(values) - 1) * quantile
    lower, upper = (
        F.get(values, round_fn(position).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return interpolate(lower, upper, position)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = (arg.cast("double") for arg in args)
    return F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *double_args
    ).cast("double")


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's t statistic with ``dof`` degrees of freedom."""
    t_squared, half = t * t, F.lit(0.5)
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    # For very large samples and small t, dof / (dof + t^2) rounds to 1, so use the complement.
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    return F.when(
        (t_squared + dof).isNotNull(),
        F.when(t_squared < 1, 1 - central_prob).otherwise(tail_prob),
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability of ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).when(
        z > 0, _call_special_function("Erf", "erfc", z / 2**0.5)
    )
