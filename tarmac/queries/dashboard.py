"""Queries for the dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarmac.ml.classifiers import BOOSTED
from tarmac.operators import dashboard, exploration
from tarmac.plans import publishing
from tarmac.queries.inputs import Inputs
from tarmac.runtime import new_scratch_path


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's flight count, delay rate, cancellation rate and mean arrival delay."""
    return dashboard.compute_network_kpis(Inputs(spark, data_dir).clean_flights())


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time performance metrics for each airline."""
    return dashboard.build_airline_scorecard(Inputs(spark, data_dir).clean_flights())


def arrival_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by total arrival delay minutes, and include the mean per flight."""
    return dashboard.rank_airlines_by_arrival_delay(
        Inputs(spark, data_dir).clean_flights()
    )


def dashboard_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay minutes and dashboard display order for each delay cause."""
    return dashboard.delay_causes(Inputs(spark, data_dir).clean_flights())


def worst_airline_and_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently delayed airline and origin airport."""
    return dashboard.find_worst_airline_and_airport(
        Inputs(spark, data_dir).clean_flights()
    )


def top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most delayed origins among the dashboard airports."""
    return _get_most_delayed_airports(Inputs(spark, data_dir), "origin")


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most delayed destinations among the dashboard airports."""
    return _get_most_delayed_airports(Inputs(spark, data_dir), "dest")


def top_risky_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 20 routes by mean predicted delay probability."""
    return dashboard.get_top_risky_routes(
        Inputs(spark, data_dir).table("flight_scores"), "model_name"
    )


def route_risk_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's predicted risk to its historical delay rate to validate the ranking."""
    inputs = Inputs(spark, data_dir)
    scores = inputs.table("flight_scores")
    return exploration.compare_route_risk_to_history(scores, inputs.clean_flights())


def refresh_dashboard(
    spark: SparkSession, data_dir: str, model_name: str = BOOSTED
) -> DataFrame:
    """Publish the data for all 13 sheets, using the given model's scores for route risk."""
    inputs = Inputs(spark, data_dir)
    sheets = publishing.refresh_dashboard(
        inputs.clean_flights(),
        inputs.table("flight_scores").filter(col("model_name") == model_name),
        inputs.table("dashboard_airports"),
        new_scratch_path(spark, "dashboard"),
    )
    return sheets.drop("display_order")


def _get_most_delayed_airports(inputs: Inputs, side: str) -> DataFrame:
    return dashboard.get_most_delayed_airports(
        inputs.clean_flights(), side, inputs.table("dashboard_airports")
    )
