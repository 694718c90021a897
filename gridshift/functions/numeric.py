"""Numeric helpers that implement the rounding and zero handling used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    least,
    lit,
    shiftright,
    signum,
    try_divide,
)

MWH_PER_GWH = 1000.0

# Scale factor from median absolute deviation to standard deviation for a normal distribution.
MADS_PER_SIGMA = 1.4826

# Floating-point tolerance: sums of doubles vary slightly depending on row order.
FLOAT_NOISE = 1e-9


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, treating values within floating-point error of a half as ties."""
    return F.round(value + signum(value) * FLOAT_NOISE, decimals)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(100.0 * part, total)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return least(greatest(value, low), high)
