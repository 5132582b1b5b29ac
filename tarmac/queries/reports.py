"""Standard delay reports and exploratory analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import aircraft, cascades, exploration, patterns, reports, weather
from tarmac.plans.publishing import publish_reports
from tarmac.queries.inputs import Inputs
from tarmac.runtime import new_scratch_path


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delay rate per airline."""
    return reports.delay_by_airline(Inputs(spark, data_dir).clean_flights())


def delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delay rate per origin airport."""
    return reports.delay_by_origin(Inputs(spark, data_dir).clean_flights())


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by scheduled departure hour."""
    return reports.delay_by_hour(Inputs(spark, data_dir).clean_flights())


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by day of the week."""
    return reports.delay_by_weekday(Inputs(spark, data_dir).clean_flights())


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay minutes by cause."""
    return reports.delay_cause_breakdown(Inputs(spark, data_dir).clean_flights())


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most delayed routes with at least 100 flights."""
    return reports.worst_routes(Inputs(spark, data_dir).clean_flights())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by month."""
    return reports.monthly_trend(Inputs(spark, data_dir).clean_flights())


def cancellation_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per airline."""
    return reports.cancellation_by_airline(Inputs(spark, data_dir).clean_flights())


def monthly_airline_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by descending delay rate within each month."""
    return reports.monthly_airline_rank(Inputs(spark, data_dir).clean_flights())


def airports_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return busy origins whose delay rate exceeds the network average, with the difference."""
    return reports.airports_above_average(Inputs(spark, data_dir).clean_flights())


def publish_delay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten reports above as tables and return a summary of each."""
    flights = Inputs(spark, data_dir).clean_flights()
    return publish_reports(flights, new_scratch_path(spark, "reports"))


def eda_airline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded delay rate per airline."""
    return exploration.compute_airline_delay_rates(
        Inputs(spark, data_dir).clean_flights()
    )


def eda_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded metrics for the 20 most delayed origins with at least 1,000 flights."""
    return exploration.get_worst_busy_airports(Inputs(spark, data_dir).clean_flights())


def eda_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded delay rate and mean delay per departure hour."""
    return exploration.compute_hourly_profile(Inputs(spark, data_dir).clean_flights())


def eda_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded total delay minutes per cause."""
    return exploration.compute_cause_totals(Inputs(spark, data_dir).clean_flights())


def eda_worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most delayed routes with at least 100 flights, ranked before rounding."""
    return exploration.get_worst_busy_routes(Inputs(spark, data_dir).clean_flights())


def explore_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five exploratory summaries above as one table in a single scan."""
    return exploration.explore_delays(Inputs(spark, data_dir).clean_flights())


def delay_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of delays and causes over month, airline, origin and hour."""
    return exploration.build_delay_cube(Inputs(spark, data_dir).clean_flights())


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delays and cancellations in rain, low visibility and wind with typical conditions."""
    inputs = Inputs(spark, data_dir)
    hourly_stats = weather.summarize_departure_hours(
        inputs.clean_flights(), inputs.table("airport_weather")
    )
    return exploration.summarize_delay_by_weather(hourly_stats)


def arrival_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays per airline, including early arrivals."""
    return patterns.compute_delay_distribution(Inputs(spark, data_dir).clean_flights())


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate arrival delay with departure delay, hour, distance and weather."""
    return patterns.compute_delay_correlations(
        Inputs(spark, data_dir).flight_features()
    )


def delay_by_hub_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delays of flights departing from hubs and from regional airports."""
    return patterns.summarize_delay_by_hub_size(Inputs(spark, data_dir).clean_flights())


def disrupted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an airport performed far worse than its trailing four-week baseline."""
    return patterns.detect_disrupted_days(Inputs(spark, data_dir).clean_flights())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per route, showing the tail that a mean hides."""
    return exploration.estimate_delay_percentiles(
        Inputs(spark, data_dir).clean_flights()
    )


def approx_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's number of distinct routes, in total and with delays."""
    return exploration.estimate_route_counts(Inputs(spark, data_dir).clean_flights())


def late_aircraft_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the chains of flights through which a late aircraft propagated its delay."""
    return cascades.trace_cascades(Inputs(spark, data_dir).clean_flights())


def cascades_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the downstream flights and delay minutes per late aircraft for each airline."""
    flights = Inputs(spark, data_dir).clean_flights()
    return cascades.summarize_cascades_by_airline(
        cascades.trace_cascades(flights), flights
    )


def aircraft_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flown leg with its aircraft's delays in the week before scheduled departure."""
    read_table = Inputs(spark, data_dir).table
    flown_legs = aircraft.get_flown_legs(
        read_table("flight_legs"),
        read_table("airports"),
        aircraft.HISTORY_DETAIL_COLUMNS,
    )
    return aircraft.with_delay_history(flown_legs)


def aircraft_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace delay propagation across each aircraft's legs, matched by tail number."""
    read_table = Inputs(spark, data_dir).table
    return aircraft.trace_aircraft_cascades(
        aircraft.get_flown_legs(read_table("flight_legs"), read_table("airports"))
    )
