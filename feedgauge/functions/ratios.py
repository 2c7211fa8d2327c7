"""Ratios and percent changes. Division by zero returns null, never an error or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column


def ctr() -> Column:
    """Return the click-through rate as a fraction: ``likes`` divided by ``views``."""
    return F.try_divide("likes", "views")


def ctr_percent() -> Column:
    """Return the click-through rate as a percentage, as used in monitoring and reports."""
    return F.try_divide(100.0 * F.col("likes"), "views")


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values smaller in magnitude than ``tolerance`` with 0 to remove rounding error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def percent_change(
    value: ColumnOrName, baseline: ColumnOrName, tolerance: float = 1e-9
) -> Column:
    """Return the percent change from ``baseline`` to ``value``."""
    return snap_to_zero((F.try_divide(value, baseline) - 1) * 100, tolerance)


def round_half_even(value: ColumnOrName, digits: int = 2) -> Column:
    """Round the scaled double half to even, matching NumPy. Never returns negative zero."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale + 0.0
