"""Exact ratios, integer rounding and ranges, and floating-point comparisons with tolerance."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

RELATIVE_TOLERANCE = 1e-9


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers and round half to even at ``digits`` decimals; 0 for a zero divisor.

    Uses decimal division because doubles cannot distinguish exact ties from nearby values.
    """
    ratio = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return coalesce(bround(ratio, digits).cast("double"), lit(0.0))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def ceil_to_multiple(value: Column, step: int) -> Column:
    """Round an integer up to a multiple of ``step``."""
    return value + pmod(-value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def inclusive_range(start: Column, stop: Column, step: int) -> Column:
    """Return the sequence from ``start`` to ``stop`` inclusive, or null if ``start > stop``."""
    return when(start <= stop, sequence(start, stop, lit(step).cast("long")))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_at_least(value: Column, bound: Column | float) -> Column:
    """Check ``value >= bound``, treating values within the relative tolerance as equal."""
    bound = lit(bound)
    return value >= bound - F.abs(bound) * RELATIVE_TOLERANCE


def is_above(value: Column, bound: Column | float) -> Column:
    """Check ``value > bound``, treating values within the relative tolerance as equal."""
    bound = lit(bound)
    return value > bound + F.abs(bound) * RELATIVE_TOLERANCE


def is_below(value: Column, bound: Column | float) -> Column:
    """Check ``value < bound``, treating values within the relative tolerance as equal."""
    return ~is_at_least(value, bound)


class ThresholdBands(NamedTuple):
    """Named value bands: the lowest band, then ascending (inclusive lower bound, name) pairs."""

    lowest: str
    thresholds: Sequence[tuple[float, str]]

    def of(self, value: Column) -> Column:
        """Return the name of the band containing ``value``, or null if ``value`` is null."""
        band = when(value.isNotNull(), self.lowest)
        for threshold, name in self.thresholds:
            band = when(is_at_least(value, threshold), name).otherwise(band)
        return band
