"""Strict number parsing, and rounding based on the exact binary value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nanvl,
    rint,
    shiftright,
    signum,
    try_divide,
    when,
)

from reportflow.schemas import RATE_TYPE

# A plain cast would also accept '1d' and '2f', which is what footnoted figures look like.
_NUMBER = r"(?i)^\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"

# Doubles of this magnitude or greater have no fractional part to round.
_EXACT_INTEGERS = 2.0**53
# Veltkamp constant: splits a double into high and low parts whose small multiples are exact.
_SPLITTER = 2.0**27 + 1


def parse_number(text: Column) -> Column:
    """Parse a decimal, scientific notation or an infinity as a double; null for anything else."""
    return without_negative_zero(when(text.rlike(_NUMBER), text.try_cast("double")))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, because Spark sorts NaN above every number."""
    return nanvl(number, lit(None).cast("double"))


def without_negative_zero(number: Column) -> Column:
    """Normalize -0.0 to 0.0, leaving other values unchanged."""
    return number + 0.0


def round_binary(number: Column, places: int) -> Column:
    """Round a double by its exact binary value, ties to even, as Python's ``round`` does.

    Spark's ``round`` and ``bround`` use the decimal representation, so they round 2.675 (stored as
    2.67499...) to 2.68. Scaling and rounding to an integer is correct unless the scaled value is a
    tie. In that case the sign of the multiplication's rounding error determines the direction, and
    Dekker's product (1971) computes that error exactly.
    """
    scale = 10.0**places
    scaled = number * scale
    split_product = number * _SPLITTER
    high = split_product - (split_product - number)
    error = (high * scale - scaled) + (number - high) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return without_negative_zero(
        when(F.abs(scaled) >= _EXACT_INTEGERS, number)
        .when(is_tie, rint(scaled + signum(error) * 0.5) / scale)
        .otherwise(rint(scaled) / scale)
    )


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles without rounding. Null if either operand is null or the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def error_rate(rejected: Column, extracted: Column) -> Column:
    """Return the rejection rate for the run log: four decimal places, or 0 if there are no rows."""
    return round_binary(coalesce(ratio(rejected, extracted), lit(0.0)), 4).cast(
        RATE_TYPE
    )


def or_zero(name: str) -> Column:
    """Replace nulls in the named column with 0, keeping the column name."""
    return coalesce(name, lit(0)).alias(name)


def clip(number: Column, limit: float) -> Column:
    """Clip ``number`` to the range ``[-limit, limit]``."""
    return when(number > limit, limit).when(number < -limit, -limit).otherwise(number)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array. Exact for decimals."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
