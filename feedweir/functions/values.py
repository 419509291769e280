"""Numeric and monetary casts and calculations for loosely typed input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    covar_pop,
    floor,
    isnan,
    stddev_pop,
    transform,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"

# Validate with a regex first, since a plain cast would also accept "NaN", "1d" and "0x1p3".
_DECIMAL_NUMERAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_WHOLE_NUMERAL = r"\A[+-]?\d++\z"


def cast_measure(text: Column) -> Column:
    """Cast a decimal string to double, allowing a sign, an exponent and surrounding whitespace."""
    return when(text.rlike(_DECIMAL_NUMERAL), text.try_cast("double"))


def cast_whole(text: Column, whole_type: str = "int") -> Column:
    """Cast an optionally signed digit string to ``whole_type``, returning null on overflow."""
    return when(text.rlike(_WHOLE_NUMERAL), text.try_cast(whole_type))


def cast_money(number: Column) -> Column:
    """Round to cents, half away from zero. Magnitudes of 100 million or more become null."""
    return number.try_cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum an amount exactly, returning a decimal type wide enough to avoid overflow."""
    return F.sum(amount).cast(TOTAL_TYPE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as an unrounded double, or null if ``divisor`` is zero."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (dividend, divisor)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def band_of_ten(value: Column) -> Column:
    """Round an integer down to a multiple of ten, e.g. -3 to -10."""
    return (floor(value / 10) * 10).try_cast("int")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_corr(x: str, y: str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns.

    The result is null for fewer than three rows or a constant column, where ``corr`` would fail.
    """
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    is_defined = (count("*") >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(is_defined & ~isnan(coefficient), clamp(coefficient, -1.0, 1.0))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return transform(array(value), func)[0]
