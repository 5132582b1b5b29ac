"""A lookup table of predicted delay risk on a travel date, for answering traveller queries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from tarmac.ml.classifiers import DelayModel
from tarmac.ml.frame import PROBABILITY
from tarmac.operators.features import fill_default_weather

_CARRIER_ORIGIN_KEY = ["op_unique_carrier", "origin"]
_CARRIER_ROUTE_KEY = [*_CARRIER_ORIGIN_KEY, "dest", "distance"]


def predict_risk_by_hour(
    flights_df: DataFrame, model: DelayModel, threshold: float, travel_date: date
) -> DataFrame:
    """Predict the delay probability for each airline, origin and hour of ``travel_date``.

    The probability is the mean over the airline's historical flights from that origin, each scored
    at that hour and date with default weather. Flights with identical resulting features are
    scored once, so the cost scales with the number of routes rather than flights.
    """
    hourly_counts_df = flights_df.groupBy(*_CARRIER_ROUTE_KEY, "dep_hour").count()
    routes_df = hourly_counts_df.groupBy(_CARRIER_ROUTE_KEY).agg(
        F.sum("count").alias("flights"),
        map_from_entries(collect_list(struct("dep_hour", "count"))).alias("by_hour"),
    )
    date_cols = {
        "month": lit(travel_date.month),
        "day_of_week": lit(travel_date.isoweekday()),
    }
    hours = explode(sequence(lit(0), lit(23)))
    scored_df = model.score(
        fill_default_weather(
            routes_df.withColumns(date_cols).withColumn("dep_hour", hours)
        )
    )

    flight_count = col("flights")
    delay_probability = col("predicted_delay_probability")
    hourly_risk_df = scored_df.groupBy(*_CARRIER_ORIGIN_KEY, "dep_hour").agg(
        F.sum(flight_count).alias("pair_flights"),
        F.sum(coalesce(try_element_at("by_hour", "dep_hour"), lit(0))).alias(
            "hour_flights"
        ),
        (F.sum(flight_count * col(PROBABILITY)) / F.sum(flight_count)).alias(
            "predicted_delay_probability"
        ),
    )
    return hourly_risk_df.withColumn(
        "predicted_is_delayed", delay_probability >= threshold
    )
