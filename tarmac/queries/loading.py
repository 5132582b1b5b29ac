"""Queries that ingest, repair and clean flight data and run data quality checks."""

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tarmac.ml.classifiers import BOOSTED
from tarmac.operators import cleaning, quality
from tarmac.plans import flights, warehouse
from tarmac.plans.load_report import load_with_report
from tarmac.plans.weather import WeatherWindow
from tarmac.queries.inputs import Inputs, create_scratch_warehouse
from tarmac.runtime import create_empty_df, materialize, run_concurrently, union_by_name
from tarmac.schemas import DELAY_PREDICTIONS
from tarmac.sources.flight_files import HEADER_ALIASES, CsvFormat, FlightDelivery
from tarmac.sources.metric_reports import DEFAULT_THRESHOLD
from tarmac.sources.tables import Batch
from tarmac.sources.warehouse import Warehouse

INITIAL_WEATHER_WINDOW = WeatherWindow(date(2025, 1, 1), date(2025, 2, 28))
LATE_WEATHER_WINDOW = WeatherWindow(date(2025, 2, 1), date(2025, 3, 31))
CAMEL_CASE_DATE_CSV_FORMAT = CsvFormat(HEADER_ALIASES | {"flightdate": "fl_date"})

CANCELLATION_REASONS_SQL = """
WITH reasons AS (
    SELECT trunc(flight_date, 'month') AS month_start, cancellation_code,
           count(*) AS cancelled_flights
    FROM flights_clean
    WHERE cancelled
    GROUP BY 1, 2
)
SELECT *,
       100D * cancelled_flights / sum(cancelled_flights) OVER (PARTITION BY month_start)
           AS share_of_month_pct
FROM reasons
"""


def audit_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's row count, missing columns and whether ingestion would skip it."""
    return FlightDelivery.in_folder(
        spark, Inputs(spark, data_dir).delivery_folder()
    ).audit()


def ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into an empty raw table, using each file's own header."""
    raw_table = create_scratch_warehouse(spark).raw
    flights.ingest(Inputs(spark, data_dir).delivery_folder(), raw_table)
    return raw_table.read()


def append_flight_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to a copy of the raw table and report the rows added per month."""
    inputs = Inputs(spark, data_dir)
    raw_table = create_scratch_warehouse(spark).raw
    raw_table.replace(inputs.table("flights_raw"))
    return flights.append_delivery(inputs.delivery_folder(), raw_table)


def repair_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table with missing dates derived from year, month and day."""
    raw_df = Inputs(spark, data_dir).table("flights_raw")
    return flights.repair_dates(raw_df, create_scratch_warehouse(spark).raw)


def filter_valid_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass every cleaning rule, keeping the raw schema."""
    return cleaning.valid_flights(Inputs(spark, data_dir).table("flights_raw"))


def rebuild_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid, non-diverted flights with their hours, flags and delay minutes by cause."""
    raw_df = Inputs(spark, data_dir).table("flights_raw")
    return flights.rebuild_clean(raw_df, create_scratch_warehouse(spark).clean)


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops, with all rejection reasons for each row."""
    raw_df = Inputs(spark, data_dir).table("flights_raw")
    return flights.rebuild_quarantine(
        raw_df, create_scratch_warehouse(spark).quarantine
    )


def diagnose_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that pass each cleaning rule, to identify which rule drops data."""
    return flights.diagnose(Inputs(spark, data_dir).table("flights_raw"))


def repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw rows, such as those caused by loading a file twice."""
    return quality.find_duplicate_rows(Inputs(spark, data_dir).table("flights_raw"))


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before loading, count each file's rows that duplicate stored or other delivered rows."""
    inputs = Inputs(spark, data_dir)
    delivery = FlightDelivery.in_folder(spark, inputs.delivery_folder())
    return quality.delivery_overlap(delivery.flights(), inputs.table("flights_raw"))


def redelivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`delivery_overlap` for files re-exported for dates that are already loaded."""
    inputs = Inputs(spark, data_dir)
    delivery = FlightDelivery.in_folder(
        spark, inputs.delivery_folder("redelivered_csv_lines")
    )
    return quality.delivery_overlap(delivery.flights(), inputs.table("flights_raw"))


def contradictory_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights per airline that pass cleaning but have inconsistent values."""
    return quality.count_inconsistencies_by_airline(
        Inputs(spark, data_dir).clean_flights()
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an airline has no flights, which can indicate a missing delivery."""
    return quality.find_reporting_gaps(Inputs(spark, data_dir).clean_flights())


def rebuild_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each clean flight with its route and the weather at its scheduled departure."""
    inputs = Inputs(spark, data_dir)
    features = create_scratch_warehouse(spark).features
    weather = inputs.table("airport_weather")
    return flights.rebuild_features(inputs.clean_flights(), weather, features)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables from the delivered files and weather pages, and return their row counts."""
    source = build_load_input(Inputs(spark, data_dir), INITIAL_WEATHER_WINDOW)
    return warehouse.build_warehouse(create_scratch_warehouse(spark), source)


def refresh_features_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, then refresh it with the delivery and late-arriving weather."""
    inputs = Inputs(spark, data_dir)
    scratch_warehouse = create_scratch_warehouse(spark)
    scratch_warehouse.weather.replace(inputs.table("airport_weather"))
    scratch_warehouse.features.replace(inputs.flight_features())
    source = build_load_input(inputs, LATE_WEATHER_WINDOW)
    return warehouse.refresh_incrementally(
        scratch_warehouse, source, Batch("deliveries", 1)
    )


def load_report(
    spark: SparkSession, data_dir: str, csv: CsvFormat = CAMEL_CASE_DATE_CSV_FORMAT
) -> DataFrame:
    """Load the delivery and weather into table copies and report rows added per file and month."""
    inputs = Inputs(spark, data_dir)
    return load_with_report(
        _create_seeded_warehouse(inputs),
        build_load_input(inputs, INITIAL_WEATHER_WINDOW, csv),
    )


def publish_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five tables in the catalog and summarize them before and after a load."""
    inputs = Inputs(spark, data_dir)
    database = f"tarmac_{uuid.uuid4().hex}"
    scratch_warehouse = _create_seeded_warehouse(inputs)
    scratch_warehouse.expose(database)

    def rebuild_and_summarize(phase: str) -> DataFrame:
        warehouse.rebuild_clean(scratch_warehouse)
        warehouse.rebuild_features(scratch_warehouse)
        return materialize(
            union_by_name(
                _summarize_catalog_table(spark, phase, database, name)
                for name in scratch_warehouse.tables
            )
        )

    before_df = rebuild_and_summarize("before")
    source = build_load_input(inputs, INITIAL_WEATHER_WINDOW)
    scores = inputs.table("flight_scores").filter(col("model_name") == BOOSTED)
    is_predicted_delayed = col("predicted_delay_probability") >= DEFAULT_THRESHOLD
    load_tasks = [
        lambda: warehouse.load_weather(scratch_warehouse, source.weather),
        lambda: flights.ingest(source.flight_folder, scratch_warehouse.raw),
        lambda: scratch_warehouse.predictions.replace(
            scores.withColumn("predicted_is_delayed", is_predicted_delayed)
        ),
    ]
    run_concurrently(spark, lambda task: task(), load_tasks)
    return before_df.union(rebuild_and_summarize("after"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that reach each downstream table, without writing any tables."""
    tables = {
        name: reader()
        for name, reader in _get_table_readers(Inputs(spark, data_dir)).items()
    }
    repaired_df = cleaning.repair_dates(tables["flights_raw"])
    return warehouse.count_rows_by_stage(tables | {"flights_raw": repaired_df})


def sql_over_tables(
    spark: SparkSession, data_dir: str, statement: str = CANCELLATION_REASONS_SQL
) -> DataFrame:
    """Run SQL against the five warehouse tables. Defaults to cancellation reasons by month."""
    return warehouse.run_sql(
        spark, _get_table_readers(Inputs(spark, data_dir)), statement
    )


def build_load_input(
    inputs: Inputs, window: WeatherWindow, csv: CsvFormat = CsvFormat()
) -> warehouse.LoadInput:
    """Build the load input for the flight files and weather pages awaiting ingestion."""
    pages_path = inputs.path("weather_pages")
    stations_path = inputs.path("weather_stations")
    weather_input = warehouse.WeatherInput(pages_path, stations_path, window)
    return warehouse.LoadInput(inputs.delivery_folder(), weather_input, csv)


def _get_table_readers(inputs: Inputs) -> dict[str, Callable[[], DataFrame]]:
    return {
        "flights_raw": lambda: inputs.table("flights_raw"),
        "flights_clean": inputs.clean_flights,
        "airport_weather": lambda: inputs.table("airport_weather"),
        "flight_features": inputs.flight_features,
        "delay_predictions": lambda: create_empty_df(inputs.spark, DELAY_PREDICTIONS),
    }


def _create_seeded_warehouse(inputs: Inputs) -> Warehouse:
    scratch_warehouse = create_scratch_warehouse(inputs.spark)
    tables_to_seed = [scratch_warehouse.raw, scratch_warehouse.weather]
    run_concurrently(
        inputs.spark,
        lambda table: table.replace(inputs.table(table.name)),
        tables_to_seed,
    )
    return scratch_warehouse


def _summarize_catalog_table(
    spark: SparkSession, phase: str, database: str, name: str
) -> DataFrame:
    df = spark.table(f"{database}.{name}")
    (date_col,) = (column for column, dtype in df.dtypes if dtype == "date")
    return df.agg(
        lit(phase).alias("phase"),
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        F.max(date_col).alias("latest_date"),
    )
