"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas
from tarmac.ml.scoring import build_recent_features
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.features import build_features
from tarmac.runtime import new_scratch_path
from tarmac.sources.replay import restore_files
from tarmac.sources.warehouse import Warehouse
from tarmac.sources.weather_pages import read_pages

INPUT_TABLES = {
    "flights_raw": schemas.FLIGHTS_RAW,
    "flight_csv_lines": schemas.FLIGHT_CSV_LINES,
    "redelivered_csv_lines": schemas.FLIGHT_CSV_LINES,
    "airport_weather": schemas.AIRPORT_WEATHER,
    "weather_stations": schemas.WEATHER_STATIONS,
    "weather_pages": schemas.WEATHER_PAGES,
    "weather_requests": schemas.WEATHER_REQUESTS,
    "flight_scores": schemas.FLIGHT_SCORES,
    "metric_reports": schemas.METRIC_REPORTS,
    "dashboard_airports": schemas.DASHBOARD_AIRPORTS,
    "flight_legs": schemas.FLIGHT_LEGS,
    "airports": schemas.AIRPORTS,
}


class Inputs:
    """Reader for the input tables and the derived DataFrames that most queries use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def weather_pages(self) -> DataFrame:
        return read_pages(self.spark, self.path("weather_pages"))

    def clean_flights(self) -> DataFrame:
        return clean_flights(self.table("flights_raw"))

    def flight_features(self) -> DataFrame:
        return build_features(self.clean_flights(), self.table("airport_weather"))

    def recent_features(self) -> DataFrame:
        return build_recent_features(
            self.clean_flights(), self.table("airport_weather")
        )

    def delivery_folder(self, table_name: str = "flight_csv_lines") -> str:
        """Restore CSV files from a table of lines into a new directory and return its path."""
        delivery_dir = new_scratch_path(self.spark, "delivery")
        restore_files(self.table(table_name), delivery_dir)
        return delivery_dir


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
