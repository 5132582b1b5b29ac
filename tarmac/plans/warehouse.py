"""Warehouse-level jobs: full load, incremental refresh and ad hoc SQL."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if

from tarmac.operators.cleaning import clean_flights
from tarmac.operators.features import refresh_weather_columns
from tarmac.plans import flights
from tarmac.plans.runs import Stage, run_stages
from tarmac.plans.weather import WeatherWindow, backfill
from tarmac.runtime import union_by_name
from tarmac.schemas import WEATHER_MEASURES, WEATHER_STATIONS
from tarmac.sources.flight_files import CsvFormat
from tarmac.sources.tables import Batch, get_distinct_months
from tarmac.sources.warehouse import Warehouse
from tarmac.sources.weather_pages import read_pages


@dataclass(frozen=True)
class WeatherInput:
    """Paths to the saved weather pages and the station list, and the window to load."""

    pages: str
    stations: str
    window: WeatherWindow

    def read_stations(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(WEATHER_STATIONS).parquet(self.stations)


@dataclass(frozen=True)
class LoadInput:
    """A directory of flight CSV files and a weather source. Omit ``weather`` to skip that stage."""

    flight_folder: str
    weather: WeatherInput | None = None
    csv: CsvFormat = field(default_factory=CsvFormat)


def build_warehouse(warehouse: Warehouse, source: LoadInput) -> DataFrame:
    """Truncate and reload the tables, and return their row counts. An interrupted build resumes."""
    stages = build_load_stages(warehouse, source)
    run_stages(warehouse.spark, f"{warehouse.root}/_runs", source, stages)
    return count_rows_by_stage(warehouse.read_all())


def build_load_stages(warehouse: Warehouse, source: LoadInput) -> dict[str, Stage]:
    """Return the full-load stages, from creating empty tables to building the feature table."""
    return {
        "create tables": lambda _: warehouse.create_empty(),
        "ingest and repair": lambda batch_id: _ingest(warehouse, source, batch_id),
        "clean": lambda _: rebuild_clean(warehouse),
        "weather": lambda batch_id: load_weather(warehouse, source.weather, batch_id),
        "features": lambda _: rebuild_features(warehouse),
    }


def rebuild_clean(warehouse: Warehouse) -> DataFrame:
    """Rebuild the clean table, recording its batch IDs so a refresh does not append them again."""
    return flights.rebuild_clean(
        warehouse.raw.read(), warehouse.clean, warehouse.raw.batches()
    )


def rebuild_features(warehouse: Warehouse) -> DataFrame:
    """Rebuild the feature table, recording its batch IDs so a refresh does not append them again."""
    clean_table = warehouse.clean
    weather_df = warehouse.weather.read()
    return flights.rebuild_features(
        clean_table.read(), weather_df, warehouse.features, clean_table.batches()
    )


def load_weather(
    warehouse: Warehouse, source: WeatherInput | None, batch_id: Batch | None = None
) -> DataFrame | None:
    """Backfill the weather table if a source is given, and return the missing airport-months."""
    if source is None:
        return None
    pages = read_pages(warehouse.spark, source.pages)
    stations = source.read_stations(warehouse.spark)
    return backfill(pages, stations, warehouse.weather, source.window, batch_id)


def refresh_incrementally(
    warehouse: Warehouse, source: LoadInput, batch_id: Batch
) -> DataFrame:
    """Ingest a delivery and late-arriving weather, and return the updated feature table.

    The result matches a full rebuild. New flights are appended, and only months with new weather
    are rewritten. Both share one weather join and one write. Each table tracks the batches it
    contains, whether loaded by a refresh or a rebuild. The job is therefore idempotent: rerunning
    a batch completes an interrupted refresh without adding duplicates.
    """
    features = warehouse.features
    weather = warehouse.weather
    _ingest(warehouse, source, batch_id)
    load_weather(warehouse, source.weather, batch_id)

    weather_batch_id = Batch(f"weather of {batch_id.source}", batch_id.number)
    pending_batches, stale_months = [], []
    if weather.has(batch_id) and not features.has(weather_batch_id):
        pending_batches.append(weather_batch_id)
        stale_months = get_distinct_months(weather.rows_of(batch_id), "obs_date")
    refresh_df = features.read(stale_months)
    months = stale_months
    if not features.has(batch_id):
        pending_batches.append(batch_id)
        new_flights = _append_clean(warehouse, batch_id)
        refresh_df = union_by_name([refresh_df, new_flights])
        months = stale_months + get_distinct_months(new_flights, "flight_date")
    if pending_batches:
        features.replace_months(
            stale_months,
            refresh_weather_columns(refresh_df, weather.read(months)),
            covers=pending_batches,
        )
    return features.read()


def count_rows_by_stage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row counts of the five warehouse tables as a single row."""
    counts_by_table = {
        "flights_raw": {
            "raw_row_count": F.count("*"),
            "rows_with_date": F.count("fl_date"),
        },
        "flights_clean": {"clean_row_count": F.count("*")},
        "airport_weather": {"weather_row_count": F.count("*")},
        "flight_features": {
            "feature_row_count": F.count("*"),
            "features_with_weather": F.count(coalesce(*WEATHER_MEASURES)),
            "delayed_flights": count_if("is_arrival_delayed"),
        },
        "delay_predictions": {"prediction_row_count": F.count("*")},
    }
    counts_df = union_by_name(
        tables[table].agg(*(count.alias(name) for name, count in counts.items()))
        for table, counts in counts_by_table.items()
    )
    return counts_df.agg(*(F.sum(name).alias(name) for name in counts_df.columns))


def run_sql(
    spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]], statement: str
) -> DataFrame:
    """Register the tables a Spark SQL statement references as temporary views, then run it."""
    for name in readers.keys() & set(re.findall(r"\w+", statement.lower())):
        readers[name]().createOrReplaceTempView(name)
    return spark.sql(statement)


def _ingest(warehouse: Warehouse, source: LoadInput, batch_id: Batch) -> None:
    flights.ingest(
        source.flight_folder, warehouse.raw, batch_id, source.csv, repair=True
    )


def _append_clean(warehouse: Warehouse, batch_id: Batch) -> DataFrame:
    """Append a batch's clean flights and return them. Cleaning is only recomputed on a retry."""
    is_retry = warehouse.clean.has(batch_id)
    clean_df = clean_flights(warehouse.raw.rows_of(batch_id))
    appended_df = warehouse.clean.append(clean_df, batch_id)
    return clean_df if is_retry else appended_df
