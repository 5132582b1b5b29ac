"""Validation and cleaning of raw flight records from the landing table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, when

from tarmac.functions.dates import clock_hour, date_from_parts
from tarmac.schemas import CAUSE_COLUMNS, FLIGHTS_CLEAN

# Industry standard: a flight is delayed if it is at least this many minutes behind schedule.
DELAY_THRESHOLD_MINUTES = 15


class ValidationRule(NamedTuple):
    """A SQL condition that every clean flight must satisfy; a null result counts as a failure."""

    name: str
    failure: str
    condition: str


# Single source of truth for cleaning, quarantine and diagnostics.
CLEANING_RULES = (
    ValidationRule("not_diverted", "diverted", "diverted IS NULL OR diverted = 0"),
    ValidationRule("positive_distance", "bad_distance", "distance > 0"),
    ValidationRule("valid_month", "bad_month", "month BETWEEN 1 AND 12"),
    ValidationRule(
        "valid_day_of_week", "bad_day_of_week", "day_of_week BETWEEN 1 AND 7"
    ),
    ValidationRule("has_date", "no_date", "fl_date IS NOT NULL"),
    ValidationRule("has_carrier", "no_carrier", "op_unique_carrier IS NOT NULL"),
    ValidationRule("has_origin", "no_origin", "origin IS NOT NULL"),
    ValidationRule("has_dest", "no_dest", "dest IS NOT NULL"),
)
_IS_VALID = " AND ".join(f"({rule.condition})" for rule in CLEANING_RULES)


def repair_dates(raw_df: DataFrame) -> DataFrame:
    """Fill a missing ``fl_date`` from year, month and day where they form a valid date."""
    derived_date = date_from_parts(col("year"), col("month"), col("day_of_month"))
    return raw_df.withColumn("fl_date", coalesce("fl_date", derived_date))


def valid_flights(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that pass every validation rule after date repair."""
    return repair_dates(raw_df).filter(_IS_VALID)


def get_rejected_flights(raw_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`valid_flights` drops, listing all failures in ``reasons``."""
    reasons = [when(_fails(rule.condition), rule.failure) for rule in CLEANING_RULES]
    rejected_df = repair_dates(raw_df).filter(_fails(_IS_VALID))
    return rejected_df.withColumn("reasons", concat_ws(",", *reasons))


def clean_flights(
    raw_df: DataFrame, delay_minutes: float = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Return valid flights with scheduled hours, status flags and cause minutes, without a shuffle.

    Cancelled flights are kept. They have no arrival delay, so they count as not delayed.
    """
    derived_cols = {
        "flight_date": col("fl_date"),
        "dep_hour": clock_hour(col("crs_dep_time")),
        "arr_hour": clock_hour(col("crs_arr_time")),
    }
    flag_cols = {
        "cancelled": col("cancelled") == 1,
        "is_arrival_delayed": col("arr_delay") >= delay_minutes,
        "is_departure_delayed": col("dep_delay") >= delay_minutes,
    }
    null_defaults = dict.fromkeys(flag_cols, False) | dict.fromkeys(CAUSE_COLUMNS, 0.0)
    return (
        valid_flights(raw_df)
        .withColumns(derived_cols | flag_cols)
        .fillna(null_defaults)
        .to(FLIGHTS_CLEAN)
    )


def _fails(condition: str) -> Column:
    return expr(f"({condition}) IS NOT TRUE")
