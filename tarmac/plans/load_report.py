"""Load job that reports the status and rows added for each flight file and airport-month."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tarmac.functions.dates import month_start
from tarmac.operators.weather import (
    AIRPORT_MONTH_KEY,
    split_into_month_windows,
    resolve_stations,
)
from tarmac.plans.warehouse import LoadInput, WeatherInput, load_weather
from tarmac.runtime import union_by_name, materialize_as_parquet
from tarmac.schemas import DATE, LONG, STRING, make_struct
from tarmac.sources.flight_files import FlightDelivery
from tarmac.sources.tables import Table
from tarmac.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = make_struct(
    kind=STRING,
    item=STRING,
    month_start=DATE,
    status=STRING,
    rows_added=LONG,
    rows_without_date=LONG,
)


def load_with_report(warehouse: Warehouse, source: LoadInput) -> DataFrame:
    """Append the flight files, backfill the weather, then write and return a load report.

    A ``flight_file`` has status ``loaded`` or ``empty``. A ``weather_month`` may also be
    ``already_present``. The logged row count changes are measured from the tables themselves.
    """
    snapshots = {table: table.read() for table in (warehouse.raw, warehouse.weather)}
    report_dfs = [_load_files(warehouse, source)]
    if source.weather:
        load_weather(warehouse, source.weather)
        report_dfs.append(
            _build_weather_month_report(
                source.weather, snapshots[warehouse.weather], warehouse
            )
        )
    for table, before_df in snapshots.items():
        log.info(
            "%s grew by %d rows", table.name, table.read().count() - before_df.count()
        )

    report_table = Table(
        warehouse.spark, f"{warehouse.root}/load_report", LOAD_REPORT_SCHEMA
    )
    report_table.replace(union_by_name(report_dfs))
    return report_table.read()


def _load_files(warehouse: Warehouse, source: LoadInput) -> DataFrame:
    delivery = FlightDelivery.in_folder(
        warehouse.spark, source.flight_folder, source.csv
    )
    flights = materialize_as_parquet(delivery.flights(), "delivered-flights")
    warehouse.raw.append(flights)
    counts_df = flights.groupBy("file_name").agg(
        count("*").alias("rows_added"),
        count_if(col("fl_date").isNull()).alias("rows_without_date"),
    )
    files_df = delivery.file_names().join(counts_df, "file_name", "left").fillna(0)
    return files_df.withColumns(
        {"kind": lit("flight_file"), "item": col("file_name"), "status": _load_status()}
    )


def _build_weather_month_report(
    source: WeatherInput, before_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    def count_hours(weather: DataFrame, output_col: str) -> DataFrame:
        by_month = weather.groupBy("airport_code", month_start("obs_date"))
        return by_month.agg(count("*").alias(output_col))

    window = source.window
    stations = resolve_stations(source.read_stations(warehouse.spark), window.airports)
    ranges_df = stations.withColumns(
        {"start_date": lit(window.start), "end_date": lit(window.end)}
    )
    existing_df = before_df.filter(col("obs_date") >= window.start.replace(day=1))
    monthly_df = (
        split_into_month_windows(ranges_df)
        .join(count_hours(existing_df, "hours_before"), AIRPORT_MONTH_KEY, "left")
        .join(
            count_hours(warehouse.weather.read(window.months()), "hours_after"),
            AIRPORT_MONTH_KEY,
            "left",
        )
        .fillna(0)
        .withColumn("rows_added", col("hours_after") - col("hours_before"))
    )
    status = when(col("hours_before") > 0, "already_present").otherwise(_load_status())
    return monthly_df.withColumns(
        {"kind": lit("weather_month"), "item": col("airport_code"), "status": status}
    )


def _load_status() -> Column:
    return when(col("rows_added") > 0, "loaded").otherwise("empty")
