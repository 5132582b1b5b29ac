"""The modelling table: pre-departure features and the arrival delay label of each flight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tarmac.operators.features import fill_default_weather
from tarmac.schemas import WEATHER_MEASURES

LABEL = "is_arrival_delayed"
PROBABILITY = "probability"

# Actual delays and cause minutes are known only after landing, so using them would leak the label.
CALENDAR_FEATURES = ("month", "day_of_week", "dep_hour")
CODE_FEATURES = ("op_unique_carrier", "origin", "dest")
NUMERIC_FEATURES = (*CALENDAR_FEATURES, "distance", *WEATHER_MEASURES)
REQUIRED_FEATURES = (*CALENDAR_FEATURES, *CODE_FEATURES, "distance")

ON_TIME = "On Time"
DELAYED = "Delayed"


def get_scorable_flights(features_df: DataFrame) -> DataFrame:
    """Drop rows that lack a required feature and fill missing weather with default values."""
    return fill_default_weather(features_df.dropna(subset=REQUIRED_FEATURES))


def model_frame(features_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ten features, 0/1 label and ``keep`` columns of labeled, scorable flights."""
    labeled_df = get_scorable_flights(features_df).dropna(subset=LABEL)
    return labeled_df.select(
        *REQUIRED_FEATURES, *WEATHER_MEASURES, col(LABEL).cast("int"), *keep
    )


def is_delayed() -> Column:
    """Return the label as a boolean column, whether it is stored as a boolean or as 0/1."""
    return col(LABEL).cast("boolean")
