"""The five warehouse tables shared by all jobs, stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas
from tarmac.sources.tables import Table


class Warehouse:
    """Provides access to the shared warehouse tables.

    The raw and clean tables are unpartitioned and keep arrival order, so writes need no shuffle.
    Weather and features are partitioned by month, because late data updates them month by month.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = str(root).rstrip("/")
        self.raw = Table(spark, f"{root}/flights_raw", schemas.FLIGHTS_RAW)
        self.clean = Table(spark, f"{root}/flights_clean", schemas.FLIGHTS_CLEAN)
        self.weather = Table(
            spark, f"{root}/airport_weather", schemas.AIRPORT_WEATHER, "obs_date"
        )
        self.features = Table(
            spark, f"{root}/flight_features", schemas.FLIGHT_FEATURES, "flight_date"
        )
        self.predictions = Table(
            spark, f"{root}/delay_predictions", schemas.DELAY_PREDICTIONS
        )
        self.quarantine = Table(
            spark, f"{root}/flights_rejected", schemas.FLIGHTS_REJECTED
        )

    @property
    def tables(self) -> dict[str, Table]:
        """The five main tables, keyed by SQL table name."""
        main_tables = (
            self.raw,
            self.clean,
            self.weather,
            self.features,
            self.predictions,
        )
        return {table.name: table for table in main_tables}

    def read_all(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.tables.items()}

    def expose(self, database: str) -> None:
        """Register catalog views of the five main tables. Every later write refreshes its view."""
        for table in self.tables.values():
            table.expose(database)

    def create_empty(self) -> None:
        """Create or truncate the five main tables, leaving them empty with their declared schemas."""
        for table in self.tables.values():
            table.clear()
