"""Exact fixed-point arithmetic for money, minutes and rounded ratios.

Stored doubles represent values with few decimal places. Floating-point sums would vary with
partitioning, and a mean exactly halfway between two cents could round either way. Values are
therefore scaled to integer hundredths, divided as integers and only then cast back to double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from taktline.functions.columns import Operand, as_column

FACTOR_SCALE = 10_000


def scaled(value: Column | str, places: int = 2) -> Column:
    """Convert a double with at most ``places`` decimals to an integer scaled by ``10**places``."""
    return F.rint(as_column(value) * 10**places).cast("long")


def from_scaled(value: Column | str, places: int = 2) -> Column:
    """Convert a scaled integer back to a double. Inverse of :func:`scaled`."""
    return as_column(value).cast("double") / 10**places


def to_scaled_factor(factor: float) -> int:
    """Convert a factor such as 0.35 to an integer in units of ``1 / FACTOR_SCALE``."""
    scaled_factor = Decimal(str(factor)) * FACTOR_SCALE
    if scaled_factor != scaled_factor.to_integral_value():
        raise ValueError(f"the factor {factor} has more than four decimals")
    return int(scaled_factor)


def to_wide_decimal(value: Operand) -> Column:
    """Cast an integer to ``decimal(38, 0)`` for products and sums that may overflow 64 bits."""
    return as_column(value).cast("decimal(38, 0)")


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def divide_and_round(
    dividend: Operand, divisor: Operand, *, half_even: bool = False
) -> Column:
    """Divide two integers and round to the nearest integer, returning null for a zero divisor.

    Ties round away from zero, or to the nearest even integer if ``half_even`` is set.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    abs_divisor = F.when(divisor != 0, F.abs(divisor))
    biased_dividend = F.abs(dividend) * 2 + abs_divisor
    magnitude = integer_divide(biased_dividend, abs_divisor * 2)
    if half_even:
        tie_rounded_to_odd = biased_dividend % (abs_divisor * 4) == abs_divisor * 2
        magnitude = magnitude - tie_rounded_to_odd.cast("long")
    return magnitude * F.when((dividend < 0) != (divisor < 0), -1).otherwise(1)


def rounded_ratio(
    dividend: Operand, divisor: Operand, places: int, *, half_even: bool = False
) -> Column:
    """Return the ratio of two integers as a double rounded to ``places`` decimals."""
    quotient = divide_and_round(
        to_wide_decimal(dividend) * 10**places,
        to_wide_decimal(divisor),
        half_even=half_even,
    )
    return from_scaled(quotient, places)


def exact_sum(value: Column | str) -> Column:
    """Aggregate two-decimal values into an exact sum, or null if there are none."""
    return from_scaled(F.sum(scaled(value)))


def exact_mean(value: Column | str) -> Column:
    """Aggregate two-decimal values into an unrounded mean, or null if there are none."""
    return F.try_divide(F.sum(scaled(value)), F.count(value) * 100)


def rounded_mean(value: Column | str, places: int = 2) -> Column:
    """Aggregate values with ``places`` decimals into a mean rounded to the same scale."""
    return from_scaled(
        divide_and_round(F.sum(scaled(value, places)), F.count(value)), places
    )


def rounded_weighted_mean(value: Column | str, weight: str) -> Column:
    """Compute ``sum(value * weight) / sum(weight)`` to two decimals. Weights must be integers."""
    return from_scaled(
        divide_and_round(
            F.sum(to_wide_decimal(scaled(value)) * F.col(weight)), F.sum(weight)
        )
    )
