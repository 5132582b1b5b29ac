"""Build the feature table by enriching clean flights with their route and departure weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from tarmac.joins import look_up
from tarmac.schemas import FLIGHT_FEATURES, WEATHER_KEY, WEATHER_MEASURES

DEPARTURE_KEY = ("origin", "flight_date", "dep_hour")

# Typical conditions, imputed when there is no observation: dry, clear and a light wind.
DEFAULT_WEATHER = {"precip_in": 0.0, "visibility_mi": 10.0, "wind_speed_mph": 8.0}


def route() -> Column:
    """Return the directed route from ``origin`` to ``dest``, or null if either is null."""
    return concat("origin", lit("-"), "dest").alias("route")


def prepare_weather_for_join(weather: DataFrame) -> DataFrame:
    """Rename the weather join keys to match the flight columns and add a ``has_weather`` flag."""
    renamed_df = weather.withColumnsRenamed(
        dict(zip(WEATHER_KEY, DEPARTURE_KEY, strict=True))
    )
    return renamed_df.withColumn("has_weather", lit(True))


def join_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the origin's weather for the scheduled departure hour and a ``has_weather`` flag.

    The join key is unique in ``weather``, so each flight appears exactly once in the output.
    """
    return look_up(flights, prepare_weather_for_join(weather), DEPARTURE_KEY).fillna(
        {"has_weather": False}
    )


def build_features(clean_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one feature row per clean flight; weather measures are null for unmatched flights."""
    return (
        join_weather(clean_df, weather).withColumn("route", route()).to(FLIGHT_FEATURES)
    )


def refresh_weather_columns(features: DataFrame, weather: DataFrame) -> DataFrame:
    """Recompute the weather columns of existing feature rows from ``weather``."""
    return build_features(features.drop(*WEATHER_MEASURES), weather)


def fill_default_weather(df: DataFrame) -> DataFrame:
    """Fill null weather measures and add missing measure columns using :data:`DEFAULT_WEATHER`."""
    missing_cols = {
        name: lit(value)
        for name, value in DEFAULT_WEATHER.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols).fillna(DEFAULT_WEATHER)
