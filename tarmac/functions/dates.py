"""Date and time expressions. All values are local time; no time zone conversion is applied."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lpad,
    sequence,
    trunc,
    when,
)


def safe_lit(value: object) -> Column:
    """Create a literal, handling very old dates (from typos) that ``lit`` shifts or rejects."""
    return lit(value.isoformat()).cast("date") if type(value) is date else lit(value)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date from its parts, or return null if invalid (e.g. 30 February)."""
    # make_date raises on invalid parts, and the optimizer may remove a condition that guards it.
    date_str = concat(lpad(year, 4, "0"), lit("-"), month, lit("-"), day)
    return when(year.between(1, 9999), date_str.try_cast("date"))


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def get_week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date, aliased as ``week_start``."""
    return trunc(day, "week").alias("week_start")


def month_sequence(start: Column, end: Column) -> Column:
    """Return the first day of each month from ``start`` to ``end``; null if months are reversed."""
    start_month = trunc(start, "month")
    end_month = trunc(end, "month")
    return when(
        start_month <= end_month,
        sequence(start_month, end_month, expr("INTERVAL 1 MONTH")),
    )


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour of an HHMM time, truncating toward zero. Null maps to 0 and 2400 to 24."""
    return (coalesce(hhmm, lit(0)) / 100).cast("int")


def minute_of_day(hhmm: Column) -> Column:
    """Convert an HHMM time to minutes since midnight, or null if the time is invalid."""
    return when(
        hhmm.between(0, 2400) & (hhmm % 100 < 60), clock_hour(hhmm) * 60 + hhmm % 100
    )
