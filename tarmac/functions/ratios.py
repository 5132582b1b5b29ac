"""Ratio expressions with well-defined handling of zero denominators and rounding ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

# A scale of 6 preserves meaningful fractions of a minute and drops floating-point summation error.
_EXACT_DECIMAL_TYPE = "decimal(33, 6)"


def ratio_or_zero(part: Column, whole: Column) -> Column:
    """Return ``part / whole``, or 0 if ``whole`` is 0."""
    return coalesce(try_divide(part, whole), lit(0.0))


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` without rounding, or null if ``whole`` is 0."""
    return try_divide(part * 100.0, whole)


def rounded_ratio(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` rounded to two decimal places, or null if the count ``whole`` is 0.

    Ties round away from zero. Rounding uses integer division on decimals, so 201 out of 20,000 is
    exactly 1.005 percent and rounds to 1.01. Values too large for a decimal are rounded as doubles.
    """
    numerator = F.abs(part.try_cast(_EXACT_DECIMAL_TYPE))
    denominator = whole.try_cast(_EXACT_DECIMAL_TYPE)
    hundredths = call_function("div", numerator * 200 + denominator, denominator * 2)
    quotient = try_divide(part.cast("double"), whole.cast("double"))
    signed_hundredths = when(
        F.abs(quotient) < 1e12, hundredths * when(part < 0, -1).otherwise(1)
    )
    return coalesce(signed_hundredths / 100.0, F.round(quotient, 2))


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(part * 100, whole)
