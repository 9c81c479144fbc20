"""Numeric column expressions shared by predictors and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0

# Differences beyond nine decimal places are treated as floating-point error.
DECIMALS = 9
EPSILON = 1e-9


def clamp(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clamp a value to a range, by default the rating scale. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with 0.0 to remove cancellation error."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def round_for_comparison(value: Column) -> Column:
    """Round to ``DECIMALS`` places so ranks and bucket edges do not depend on summation order."""
    return F.round(value, DECIMALS)


def null_if_nan(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def leave_one_out_mean(count: Column, mean: Column, excluded_value: Column) -> Column:
    """Return the mean of ``count`` values without ``excluded_value``, or null if ``count`` is 1."""
    return snap_to_zero(F.try_divide(count * mean - excluded_value, count - 1))


def rmse(prediction: Column, actual: Column) -> Column:
    """Aggregate the root mean squared error over rows where both values are non-null."""
    error = prediction - actual
    return F.sqrt(F.avg(error * error))
