"""Streaming jobs for flight file ingestion, features, predictions and live statistics.

Flight records can arrive weeks late and none may be dropped, so no query sets a watermark.
"""

import math
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.dates import safe_lit
from tarmac.joins import broadcast_if_small
from tarmac.ml.frame import LABEL, REQUIRED_FEATURES
from tarmac.ml.scoring import predict
from tarmac.ml.store import ModelStore
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.features import build_features, join_weather, route
from tarmac.operators.reports import monthly_airline_rank
from tarmac.operators.summaries import (
    MEASURE_INPUT_COLUMNS,
    MEASURE_TYPES,
    avg_arr_delay,
    delay_rate_pct,
    summarize,
)
from tarmac.runtime import collect_summary, materialize, get_shuffle_partitions
from tarmac.schemas import DATE, DOUBLE, INT, LONG, STRING, make_struct
from tarmac.sources.flight_files import CSV_GLOB, CsvFormat, FlightDelivery
from tarmac.sources.storage import HadoopFiles, is_hidden, escape_glob
from tarmac.sources.tables import Batch, Table
from tarmac.streaming.batches import Progress, run_between_batches, for_each_batch

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ORIGIN_DAY_KEYS = ("flight_date", "origin")
_FLIGHTS_PER_TASK = 500_000


def load_files(
    folder: str,
    landing_table: Table,
    config: Progress,
    max_files_per_trigger: int = 1000,
    csv: CsvFormat = CsvFormat(),
) -> StreamingQuery:
    """Append each CSV file that arrives in ``folder`` to the landing table, exactly once.

    The stream carries only the paths of new files. The batch reader loads their contents, so each
    file is parsed with its own header and large files are split across tasks. Spark's file source
    skips names that start with ``.`` or ``_``, so those files are polled for at startup and between
    micro-batches, and are tracked by batch ID in the table rather than in the checkpoint.
    """
    spark, folder, write_lock = landing_table.spark, str(folder), threading.Lock()
    new_files_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .options(maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True)
        # By default, Spark skips files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .load(f"{escape_glob(folder)}/{CSV_GLOB}")
        .select("path")
    )

    def ingest_files(paths: list[str], batch_id: Batch) -> None:
        with write_lock:
            if paths and not landing_table.has(batch_id):
                landing_table.append(
                    FlightDelivery(spark, paths, csv).flights(), batch_id
                )
                landing_table.compact()

    def write_batch(files_df: DataFrame, batch_id: Batch) -> None:
        ingest_files(
            [row.path for row in files_df.collect() if not is_hidden(row.path)],
            batch_id,
        )

    def ingest_hidden_files() -> None:
        for path in filter(
            is_hidden, HadoopFiles(spark).matching(folder, f"[_.]{CSV_GLOB}")
        ):
            ingest_files([path], Batch(f"{config.folder}: {path}"))

    ingest_hidden_files()
    query = for_each_batch(new_files_df, write_batch, config)
    if config.interval:
        run_between_batches(spark, query, ingest_hidden_files)
    return query


def append_features(
    raw_df: DataFrame, weather: DataFrame, features: Table, config: Progress
) -> StreamingQuery:
    """Clean a stream of raw flights, join the stored weather and append to the feature table."""

    def write_batch(clean: DataFrame, batch_id: Batch) -> None:
        features.append(build_features(clean, _prepare_batch(clean, weather)), batch_id)
        features.compact()

    return for_each_batch(clean_flights(raw_df), write_batch, config)


def append_predictions(
    raw_df: DataFrame,
    weather: DataFrame,
    models: ModelStore,
    predictions_table: Table,
    config: Progress,
) -> StreamingQuery:
    """Score a stream of raw flights using the saved model and threshold, loaded once at startup."""
    saved_model = models.load()
    threshold = saved_model.threshold()

    def write_batch(clean: DataFrame, batch_id: Batch) -> None:
        features_df = join_weather(clean, _prepare_batch(clean, weather)).withColumn(
            "route", route()
        )
        predictions_table.append(
            predict(features_df, saved_model.model, threshold), batch_id
        )
        predictions_table.compact()

    input_df = clean_flights(raw_df).select("flight_date", *REQUIRED_FEATURES, LABEL)
    return for_each_batch(input_df, write_batch, config)


class DailyOriginDelays:
    """Daily delay and cancellation aggregates per origin airport, updated as late records arrive.

    The number of days is unbounded, so the aggregates live in the table rather than in streaming
    state. Each micro-batch is aggregated separately and merged into the affected month partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = make_struct(flight_date=DATE, origin=STRING, **MEASURE_TYPES)
        self.table = Table(spark, path, schema, monthly_by="flight_date")

    def follow(self, raw_df: DataFrame, config: Progress) -> StreamingQuery:
        """Start a query that updates the table from a stream of raw flights."""

        def write_batch(clean: DataFrame, batch_id: Batch) -> None:
            updates_df = materialize(summarize(clean, *_ORIGIN_DAY_KEYS))
            self.table.merge(
                updates_df, lambda df: summarize(df, *_ORIGIN_DAY_KEYS), batch_id
            )

        # Spark cannot push column pruning through foreachBatch, so select the columns up front.
        input_df = clean_flights(raw_df).select(
            *_ORIGIN_DAY_KEYS, *MEASURE_INPUT_COLUMNS
        )
        return for_each_batch(input_df, write_batch, config)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *_ORIGIN_DAY_KEYS,
            "total_flights",
            "delayed_flights",
            "cancelled_flights",
            delay_rate_pct(),
            avg_arr_delay().alias("avg_arr_delay_min"),
        )


class MonthlyAirlineRank:
    """The monthly airline ranking, overwritten after every micro-batch.

    Airline and month have low cardinality, so the running counts are kept in Spark's state store.
    There is one store instance per shuffle partition, so prefer a session with few partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = make_struct(
            month_start=DATE,
            airline=STRING,
            total_flights=LONG,
            delay_rate_pct=DOUBLE,
            delay_rank=INT,
        )
        self.table = Table(spark, path, schema)

    def follow(self, raw_df: DataFrame, config: Progress) -> StreamingQuery:
        """Start a query that updates the ranking from a stream of raw flights."""

        def write_batch(counts_df: DataFrame, _: Batch) -> None:
            # A replayed batch must still be consumed to restore state; the overwrite is idempotent.
            self.table.replace(monthly_airline_rank(counts_df))

        running_counts_df = summarize(clean_flights(raw_df), "month_start", "airline")
        return for_each_batch(
            running_counts_df, write_batch, config, output_mode="complete"
        )

    def read(self) -> DataFrame:
        return self.table.read()


def get_weather_for_flights(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Filter weather to the flights' (date, origin) keys, so a late record adds only one key."""
    origin_days_df = flights.select(*_ORIGIN_DAY_KEYS).distinct()
    days = collect_summary(origin_days_df.select("flight_date").distinct(), "days")
    filtered_weather_df = weather.filter(
        col("obs_date").isin([safe_lit(day) for (day,) in days])
    )
    join_keys = ["obs_date", "airport_code"]
    return filtered_weather_df.join(
        broadcast_if_small(origin_days_df.toDF(*join_keys)), join_keys, "left_semi"
    )


def _prepare_batch(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Set shuffle partitions from the micro-batch's row count and return the weather it needs.

    A streaming query runs in a cloned session and would otherwise keep the partition count from its
    first run, however large the backlog. The batch is not cached, as rereading its files is cheaper.
    """
    origin_days_df = materialize(clean.groupBy(*_ORIGIN_DAY_KEYS).count())
    flight_count = origin_days_df.agg(F.sum("count")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(weather.sparkSession),
        math.ceil(flight_count / _FLIGHTS_PER_TASK),
    )
    clean.sparkSession.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return get_weather_for_flights(origin_days_df, weather)
