"""Ratio and rounding helpers that round ties correctly despite floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dividing two operands of this type gives a result with 16 decimal places.
_OPERAND_TYPE = "decimal(22,2)"

# Digits of a computed double beyond this many decimal places are treated as floating-point error.
_PRE_ROUND_PLACES = 10


def _round(value: Column, places: int, half_even: bool) -> Column:
    return F.bround(value, places) if half_even else F.round(value, places)


def _safe_divide(*operands: Column | str) -> Column:
    columns = (
        F.col(operand) if isinstance(operand, str) else operand for operand in operands
    )
    return F.try_divide(*(column.cast(_OPERAND_TYPE) for column in columns))


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    half_even: bool = False,
) -> Column:
    """Return the rounded ratio of two counts or amounts, or null if the denominator is 0.

    Ties round away from zero unless ``half_even`` is set.
    """
    return _round(_safe_divide(numerator, denominator), places, half_even).cast(
        "double"
    )


def rounded_percent(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    half_even: bool = False,
) -> Column:
    """Return the ratio as a percentage, with the same rounding rules as ``rounded_ratio``."""
    return (
        _round(_safe_divide(numerator, denominator), places + 2, half_even) * 100
    ).cast("double")


def rounded(value: Column | str, places: int, half_even: bool = False) -> Column:
    """Round a double, ignoring floating-point error (3.1249999999999996 is treated as 3.125)."""
    return _round(F.round(value, _PRE_ROUND_PLACES), places, half_even)
