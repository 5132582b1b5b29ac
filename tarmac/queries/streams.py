"""Streaming jobs that replay their input in micro-batches and stop once it is all processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tarmac.queries.inputs import Inputs, create_scratch_warehouse
from tarmac.queries.training import train_and_save_baseline
from tarmac.runtime import new_scratch_path
from tarmac.schemas import FLIGHTS_RAW_BY_FILE
from tarmac.sources.replay import replay_as_stream, restore_files
from tarmac.sources.tables import Table
from tarmac.streaming import flights
from tarmac.streaming.batches import Progress
from tarmac.streaming.weather import HourlyWeather


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flight files in two deliveries, restarting the stream in between."""
    lines = Inputs(spark, data_dir).table("flight_csv_lines")
    input_dir = new_scratch_path(spark, "inbox")
    config = _create_progress(spark)
    landing = Table(spark, new_scratch_path(spark, "landing"), FLIGHTS_RAW_BY_FILE)
    is_first_delivery = xxhash64("file_name") < 0
    for delivery_filter in (is_first_delivery, ~is_first_delivery):
        restore_files(lines.filter(delivery_filter), input_dir)
        flights.load_files(input_dir, landing, config).awaitTermination()
    return landing.read()


def stream_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally from the flight stream."""
    inputs = Inputs(spark, data_dir)
    features = create_scratch_warehouse(spark).features
    raw_stream = _replay_via_scratch_folder(inputs.table("flights_raw"))
    weather = inputs.table("airport_weather")
    flights.append_features(
        raw_stream, weather, features, _create_progress(spark)
    ).awaitTermination()
    return features.read()


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the baseline model, then predict the delay probability of each streamed flight."""
    inputs = Inputs(spark, data_dir)
    predictions = create_scratch_warehouse(spark).predictions
    model_store = train_and_save_baseline(inputs.flight_features())
    config = _create_progress(spark)
    raw_stream = _replay_via_scratch_folder(inputs.table("flights_raw"))
    weather = inputs.table("airport_weather")
    flights.append_predictions(
        raw_stream, weather, model_store, predictions, config
    ).awaitTermination()
    return predictions.read()


def stream_daily_origin_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily delays and cancellations per origin from the flight stream."""
    daily_delays = flights.DailyOriginDelays(
        spark, new_scratch_path(spark, "daily-origin-delays")
    )
    raw_stream = _replay_via_scratch_folder(
        Inputs(spark, data_dir).table("flights_raw")
    )
    daily_delays.follow(raw_stream, _create_progress(spark)).awaitTermination()
    return daily_delays.read()


def stream_monthly_airline_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly airline ranking from the flight stream."""
    ranking = flights.MonthlyAirlineRank(
        spark, new_scratch_path(spark, "monthly-airline-rank")
    )
    raw_stream = _replay_via_scratch_folder(
        Inputs(spark, data_dir).table("flights_raw")
    )
    ranking.follow(raw_stream, _create_progress(spark)).awaitTermination()
    return ranking.read()


def stream_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly weather from the stream of response pages."""
    inputs = Inputs(spark, data_dir)
    weather = HourlyWeather(spark, new_scratch_path(spark, "hourly-weather"))
    pages = _replay_via_scratch_folder(inputs.table("weather_pages"))
    stations = inputs.table("weather_stations")
    weather.follow(pages, stations, _create_progress(spark)).awaitTermination()
    return weather.read()


def _replay_via_scratch_folder(df: DataFrame) -> DataFrame:
    return replay_as_stream(df, new_scratch_path(df.sparkSession, "inbox"))


def _create_progress(spark: SparkSession) -> Progress:
    return Progress(new_scratch_path(spark, "progress"))
