"""Load weather pages into the weather table. Existing hourly records are never updated."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tarmac.functions.dates import month_start
from tarmac.joins import broadcast_if_small
from tarmac.operators.weather import (
    AIRPORT_MONTH_KEY,
    hourly_weather,
    get_pending_months,
    resolve_stations,
    get_new_weather_hours,
    exclude_stored_months,
)
from tarmac.runtime import materialize
from tarmac.schemas import WEATHER_KEY
from tarmac.sources.tables import Batch, Table, get_distinct_months, publish
from tarmac.sources.weather_pages import page_records, filter_pages_by_months

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WeatherWindow:
    """Backfill range, from the first day of ``start``'s month through ``end``.

    If ``airports`` is empty, every airport with a weather station is included.
    """

    start: date
    end: date
    airports: Sequence[str] = ()

    def months(self) -> list[date]:
        start_index, end_index = (
            12 * day.year + day.month - 1 for day in (self.start, self.end)
        )
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(start_index, end_index + 1)
        ]


def backfill(
    pages: DataFrame,
    stations: DataFrame,
    weather: Table,
    window: WeatherWindow,
    batch_id: Batch | None = None,
) -> DataFrame:
    """Load the window's airport-months that have no rows yet, and return those still missing.

    New rows are appended atomically, so a month is never partially loaded and reruns are
    idempotent. Pages are not parsed if their station has no pending months or they contain no date
    in the window's months. The missing airport-months are also written to a table at ``weather``'s
    path with the suffix ``_missing``.
    """
    airport_stations = resolve_stations(stations, window.airports)
    _warn_on_unknown_airports(airport_stations, window.airports)

    existing_df = weather.read(window.months())
    pending_months = materialize(
        get_pending_months(airport_stations, existing_df, window.start, window.end)
    )
    pending_lookup = broadcast_if_small(pending_months)

    in_window = col("obs_date").between(window.start.replace(day=1), window.end)
    pending_pages = filter_pages_by_months(pages, window.months()).join(
        pending_lookup, "station_id", "left_semi"
    )
    records = page_records(pending_pages).filter(in_window)
    hourly_df = hourly_weather(records, airport_stations).withColumn(
        "month_start", month_start("obs_date")
    )
    appended_df = weather.append(
        hourly_df.join(pending_lookup, AIRPORT_MONTH_KEY, "left_semi"), batch_id
    )

    missing_months = exclude_stored_months(pending_months, appended_df)
    missing_table = publish(missing_months, f"{weather.path}_missing")
    if missing_count := missing_table.read().count():
        log.warning(
            "No weather records for %d airport-months, listed in %s",
            missing_count,
            missing_table.path,
        )
    return missing_table.read()


def insert_new(incoming_df: DataFrame, weather: Table) -> DataFrame:
    """Insert hourly records with new keys, and return the full table with an ``is_new`` flag.

    Unlike :func:`backfill`, this also fills gaps in months that already have rows.
    """
    incoming_df = materialize(incoming_df)
    appended_df = weather.append(
        get_new_weather_hours(
            incoming_df, weather.read(get_distinct_months(incoming_df, "obs_date"))
        )
    )
    new_keys = broadcast_if_small(
        appended_df.select(*WEATHER_KEY, lit(True).alias("is_new"))
    )
    return (
        weather.read()
        .join(new_keys, list(WEATHER_KEY), "left")
        .fillna({"is_new": False})
    )


def _warn_on_unknown_airports(
    airport_stations: DataFrame, airports: Sequence[str]
) -> None:
    if airports:
        known_airports = {
            row.airport_code
            for row in airport_stations.select("airport_code").distinct().collect()
        }
        for airport in sorted(set(airports) - known_airports):
            log.warning("Skipping airport %s: it has no weather station", airport)
