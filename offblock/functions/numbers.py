"""Arithmetic that handles NaN, infinity and empty groups, plus number formatting for reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

# Upper bound on the decimal places needed to show all significant digits of a double.
_MAX_FRACTION_DIGITS = 340


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite.

    Spark orders NaN above every number, so ``value > 0`` alone would not filter it out.
    """
    return F.abs(value) < math.inf


def finite_or_null(column: str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(is_finite(column), col(column))


def positive_or_null(column: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = col(column)
    return when((value > 0) & (value < math.inf), value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100


def mean_or_zero(total: Column | str, count: Column | str) -> Column:
    """Return the mean as ``total / count``, or zero if there are no values."""
    return coalesce(try_divide(total, count), lit(0.0))


def sum_where(column: str, condition: Column) -> Column:
    """Sum a column over the rows that match a condition, returning zero if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def format_plain_decimal(value: Column) -> Column:
    """Format as the shortest decimal with a fraction and no exponent: 3.0, 14.5, 10000000.0."""
    pattern = "0.0".ljust(_MAX_FRACTION_DIGITS + 2, "#")
    return call_function("format_number", value, lit(pattern))


def format_two_decimals(value: Column) -> Column:
    """Format to two decimals, rounding the exact binary value half to even: 0.125 gives 0.12."""
    return call_function("format_number", value, lit("0.00"))
