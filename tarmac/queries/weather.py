"""Queries that parse, load and audit airport weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import weather
from tarmac.plans.weather import WeatherWindow, backfill, insert_new
from tarmac.queries.inputs import Inputs, create_scratch_warehouse
from tarmac.sources.tables import Table
from tarmac.sources.weather_pages import parse_page_progress, page_records

WINTER_WINDOW = WeatherWindow(date(2024, 11, 15), date(2025, 3, 10))


def parse_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all saved response pages into typed readings with their local date and hour."""
    return page_records(Inputs(spark, data_dir).weather_pages()).drop("page_offset")


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate saved pages to one row per airport and hour, with each measure's last reading."""
    inputs = Inputs(spark, data_dir)
    records = page_records(inputs.weather_pages())
    return weather.hourly_weather(records, inputs.table("weather_stations"))


def backfill_weather(
    spark: SparkSession, data_dir: str, window: WeatherWindow = WINTER_WINDOW
) -> DataFrame:
    """Backfill missing airport-months into a copy of the weather table and return the copy."""
    inputs = Inputs(spark, data_dir)
    weather_table = _create_seeded_weather_table(inputs)
    backfill(
        inputs.weather_pages(), inputs.table("weather_stations"), weather_table, window
    )
    return weather_table.read()


def insert_new_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the weather table with all new hours from the saved pages inserted."""
    return insert_new(
        hourly_weather(spark, data_dir),
        _create_seeded_weather_table(Inputs(spark, data_dir)),
    )


def resolve_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports and stations covered by each backfill request."""
    read_table = Inputs(spark, data_dir).table
    return weather.join_requested_stations(
        read_table("weather_requests"), read_table("weather_stations")
    )


def pending_weather_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-months that each backfill request still has to download."""
    read_table = Inputs(spark, data_dir).table
    return weather.get_pending_downloads(
        read_table("weather_requests"),
        read_table("weather_stations"),
        read_table("airport_weather"),
    )


def incomplete_weather_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-months whose download failed or stopped early but may appear complete."""
    pages = Inputs(spark, data_dir).weather_pages()
    return weather.find_incomplete_downloads(parse_page_progress(pages))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of flights with a matching weather record, per origin and month."""
    inputs = Inputs(spark, data_dir)
    return weather.compute_weather_coverage(
        inputs.clean_flights(),
        inputs.table("airport_weather"),
        inputs.table("weather_stations"),
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing hours within airport-months that are considered loaded."""
    return weather.find_weather_gaps(Inputs(spark, data_dir).table("airport_weather"))


def revised_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings that differ from the values in the saved pages."""
    stored_weather = Inputs(spark, data_dir).table("airport_weather")
    return weather.find_revised_readings(
        hourly_weather(spark, data_dir), stored_weather
    )


def _create_seeded_weather_table(inputs: Inputs) -> Table:
    table = create_scratch_warehouse(inputs.spark).weather
    table.replace(inputs.table("airport_weather"))
    return table
