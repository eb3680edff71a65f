"""Rounding, null-safe arithmetic, binning and scaling."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    rint,
    signum,
    try_divide,
    when,
    width_bucket,
    zeroifnull,
)

from tapmart.functions.expressions import ColumnOrName, as_column


def round_half_away(value: ColumnOrName, decimals: int) -> Column:
    """Round a double to ``decimals`` places by scaling it and rounding half away from zero.

    Spark's ``round`` uses the decimal string representation instead, so it rounds 1.005 (really 1.00499...) up to
    1.01, and it allocates a ``BigDecimal`` for every row. Values too large to scale are already integral.
    """
    value, factor = as_column(value), 10.0**decimals
    scaled = value * factor
    rounded_half_even = rint(scaled)
    remainder = F.abs(scaled - rounded_half_even)
    return (
        when(remainder < 0.5, rounded_half_even / factor)
        .when(remainder == 0.5, (scaled + signum(scaled) * 0.5) / factor)
        .otherwise(value)
    )


def safe_add(*values: ColumnOrName) -> Column:
    """Sum the values, treating null as 0."""
    return reduce(operator.add, map(zeroifnull, values))


def safe_subtract(*values: ColumnOrName) -> Column:
    """Subtract the remaining values from the first, treating null as 0."""
    return reduce(operator.sub, map(zeroifnull, values))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def equal_width_band(
    value: ColumnOrName, low: float, high: float, num_bands: int
) -> Column:
    """Return the 1-based equal-width bin of a value in ``[low, high)``; 0 if below, ``num_bands + 1`` if above."""
    if num_bands < 1 or not low < high:
        raise ValueError("Banding needs at least one band and low < high.")
    return width_bucket(value, lit(float(low)), lit(float(high)), num_bands)


def min_max_score(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale a value so that ``low`` maps to 0 and ``high`` to 100; null if the bounds are equal."""
    return try_divide(100.0 * (value - low), high - low)


def sample_stdev_sql(value: str) -> str:
    """Build SQL for a sample standard deviation that is exactly 0 when all values are equal.

    Merging partial aggregates can leave a floating-point error of about 1e-13, which a z-score would amplify.
    """
    is_constant = f"count({value}) > 1 AND min({value}) = max({value})"
    return f"CASE WHEN {is_constant} THEN 0D ELSE stddev_samp({value}) END"
