"""Streaming job that upserts weather API pages into an hourly table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.weather import (
    LATEST_READINGS_SCHEMA,
    get_latest_readings,
    merge_last_readings,
    extract_reading_values,
)
from tarmac.runtime import materialize, repartition_small_scan
from tarmac.sources.tables import Batch, Table
from tarmac.sources.weather_pages import page_records
from tarmac.streaming.batches import Progress, for_each_batch


class HourlyWeather:
    """An hourly weather table that handles duplicate, revised and out-of-order pages.

    Each reading is stored with its position in the download order. However late a page arrives, it
    overwrites only readings that precede it in that order, so the query needs no streaming state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, LATEST_READINGS_SCHEMA, monthly_by="obs_date")

    def follow(
        self, pages_df: DataFrame, stations_df: DataFrame, config: Progress
    ) -> StreamingQuery:
        """Start a query that upserts readings from a stream of pages."""

        def write_batch(batch_df: DataFrame, batch_id: Batch) -> None:
            records_df = page_records(repartition_small_scan(batch_df))
            updates_df = materialize(get_latest_readings(records_df, stations_df))
            self.table.merge(updates_df, merge_last_readings, batch_id)

        return for_each_batch(pages_df, write_batch, config)

    def read(self) -> DataFrame:
        return extract_reading_values(self.table.read())
