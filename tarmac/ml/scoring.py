"""Batch scoring of flight features with a trained model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarmac.ml.classifiers import DelayModel
from tarmac.ml.frame import (
    CODE_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PROBABILITY,
    get_scorable_flights,
)
from tarmac.operators.features import build_features, fill_default_weather
from tarmac.operators.ordering import SortKey, get_top_n_rows, get_value_at_rank
from tarmac.runtime import materialize
from tarmac.schemas import DELAY_PREDICTIONS
from tarmac.sources.metric_reports import DEFAULT_THRESHOLD

RECENT_FLIGHTS_LIMIT = 200_000

_NEWEST_FIRST = SortKey("flight_date", descending=True)
_FLIGHT_COLUMNS = (*CODE_FEATURES, "route", *NUMERIC_FEATURES, LABEL)


def build_recent_features(
    clean_df: DataFrame, weather: DataFrame, limit: int = RECENT_FLIGHTS_LIMIT
) -> DataFrame:
    """Build features for only the dates that :func:`recent_flights` will select from.

    This avoids joining the full flight history to weather when no feature table is stored.
    """
    start_date = get_value_at_rank(clean_df, _NEWEST_FIRST, limit)
    if start_date is not None:
        clean_df = clean_df.filter(col("flight_date") >= start_date)
        weather = weather.filter(col("obs_date") >= start_date)
    return materialize(
        build_features(clean_df, weather).select("flight_date", *_FLIGHT_COLUMNS)
    )


def recent_flights(features: DataFrame, limit: int = RECENT_FLIGHTS_LIMIT) -> DataFrame:
    """Return the most recent flights, with missing weather filled with defaults.

    The other columns break ties on the earliest date, so the selection is deterministic.
    """
    dated_df = features.filter(col("flight_date").isNotNull())
    flights = fill_default_weather(dated_df).select("flight_date", *_FLIGHT_COLUMNS)
    return get_top_n_rows(
        flights, [_NEWEST_FIRST, *map(SortKey, _FLIGHT_COLUMNS)], limit
    )


def predict(
    features: DataFrame, model: DelayModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one prediction per flight with the required features; the label may be null."""
    prediction_cols = {
        "actual_is_delayed": col(LABEL).cast("boolean"),
        "predicted_is_delayed": col(PROBABILITY) >= threshold,
        "predicted_delay_probability": col(PROBABILITY),
    }
    scored_df = model.score(get_scorable_flights(features))
    return scored_df.withColumns(prediction_cols).select(DELAY_PREDICTIONS.names)
