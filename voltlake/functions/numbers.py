"""Number parsing and ratios. Rounding uses decimal types, which represent ties such as 1.005 exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def parse_integer(text: Column | str) -> Column:
    """Parse a plain decimal as a bigint, rounding half away from zero. Return null on invalid input or overflow."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(rf"\A{PLAIN_NUMBER_PATTERN}\z"),
        trimmed.try_cast("decimal(20,0)").try_cast("bigint"),
    )


def sentinel_to_null(number: Column, sentinel: int = 0) -> Column:
    """Replace the sentinel for an unknown value with null so that averages exclude it."""
    return F.nullif(number, F.lit(sentinel))


def ratio(
    numerator: Column, denominator: Column, scale: int, ties_to_even: bool = False
) -> Column:
    """Return the rounded quotient of two integers as a double, or null if the denominator is zero."""
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    rounded = F.bround(quotient, scale) if ties_to_even else F.round(quotient, scale)
    return rounded.cast("double")


def percent(
    part: Column, total: Column, scale: int, ties_to_even: bool = False
) -> Column:
    return ratio(part * 100, total, scale, ties_to_even)


def at_least_one(number: Column) -> Column:
    """Clamp a divisor to a minimum of 1. Unlike ``greatest``, this preserves nulls."""
    return F.when(number < 1, 1).otherwise(number)
