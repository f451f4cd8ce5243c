"""Division and rounding helpers with explicit edge-case handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    pmod,
    sqrt,
    try_divide,
    when,
)

# Added to the denominator of every derived flow ratio.
RATIO_EPSILON = 1e-6


def floor_to(value: Column, step: int) -> Column:
    """Floor ``value`` to a multiple of ``step`` using integer arithmetic, even when negative."""
    return value - pmod(value, lit(step))


def smoothed_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / (denominator + RATIO_EPSILON)``, or null on division by zero."""
    return try_divide(col(numerator), col(denominator) + RATIO_EPSILON)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half-even to two decimals; null if ``total`` is 0.

    Uses integer arithmetic because doubles cannot distinguish exact ties from near ties.
    """
    divisor = nullif(total, lit(0))
    hundredths = call_function("div", count * 10_000, divisor)
    twice_remainder = 2 * (count * 10_000 % divisor)
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (hundredths % 2 == 1)
    )
    return (hundredths + should_round_up.cast("long")) / 100


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for a ratio of counts, with 36 decimals so only equal fractions tie."""
    digits, remainder = [], numerator
    for _ in range(2):
        shifted = remainder.cast("decimal(19, 0)") * 10**18
        digits.append(call_function("div", shifted, denominator))
        remainder = shifted % denominator
    return array(*digits)


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation of integers from their sums; 0 if ``count`` < 2.

    Centring on the integer part of the mean keeps the subtraction exact.
    """
    int_mean = call_function("div", total, count)
    remainder = total % count
    sum_sq_deviations = (
        sum_squares
        - int_mean.cast("double") * (total + remainder)
        - F.pow(remainder, 2) / count
    )
    return when(
        count > 1, sqrt(greatest(sum_sq_deviations, lit(0.0)) / (count - 1))
    ).otherwise(0.0)
