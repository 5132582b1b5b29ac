"""Parse strings into typed values. Invalid input becomes null, even in ANSI mode."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    regexp_replace,
    rint,
    substring,
    substring_index,
    when,
)

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# Spark's casts also accept "NaN", "1f", "0x1p3" or "2025-02", so validate the format first.
_DECIMAL_PATTERN = r"\A *[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+ *\z"
_DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)(?<y>\d{4})",
    "MM": r"(?<M>\d\d)",
    "M": r"(?<M>\d\d?)",
    "dd": r"(?<d>\d\d)",
    "d": r"(?<d>\d\d?)",
}
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_ZONE_NAME_PATTERN = r"(?![AaPp][Mm]\b)[A-Za-z][\w/-]*"
_ZONE_PATTERN = rf" ?(?:{_ZONE_NAME_PATTERN})?(?:[+-]\d\d?(?::?\d\d){{0,2}})?(?: ?\[[^\]]+\]| {_ZONE_NAME_PATTERN})?"
_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_TIME_OF_DAY_PATTERN}{_ZONE_PATTERN}\z"
)


def parse_decimal(text: Column) -> Column:
    """Parse a number like ``-5.00`` or ``1e3``, optionally space-padded. May overflow to infinity."""
    return when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def finite(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return when(F.abs(number) < float("inf"), number)


def whole(number: Column) -> Column:
    """Cast to a 32-bit integer if lossless (``452.0``); otherwise return null (``452.5``)."""
    return when(number == rint(number), number.try_cast("int"))


def parse_flight_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format, ignoring everything from the first space on.

    A format consists of ``yyyy``, ``MM`` or ``M``, ``dd`` or ``d``, and punctuation.
    """
    date_str = substring_index(text, " ", 1)
    candidates = [
        when(
            date_str.rlike(pattern), regexp_replace(date_str, pattern, "${y}-${M}-${d}")
        )
        for pattern in map(_date_format_to_regex, formats)
    ]
    return coalesce(*(candidate.try_cast("date") for candidate in candidates))


def _date_format_to_regex(date_format: str) -> str:
    tokens = re.split("(y+|M+|d+)", date_format)
    if sorted(field[0] for field in tokens if field in _DATE_FIELD_PATTERNS) != [
        "M",
        "d",
        "y",
    ]:
        raise ValueError(
            f"The date format {date_format!r} needs one year, one month and one day"
        )
    return rf"\A{''.join(_DATE_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)}\z"


def is_timestamp(text: Column) -> Column:
    """Check whether the text is a valid timestamp like ``2025-01-03T00:54:00``, in any time zone."""
    return text.rlike(_TIMESTAMP_PATTERN) & extract_local_date(text).isNotNull()


def extract_local_date(timestamp: Column) -> Column:
    """Extract the date from a timestamp string without time zone conversion."""
    return substring(timestamp, 1, 10).try_cast("date")


def extract_local_hour(timestamp: Column) -> Column:
    """Extract the hour from a timestamp string without time zone conversion."""
    return substring(timestamp, 12, 2).try_cast("int")
