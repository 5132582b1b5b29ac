"""Streaming tests that inject a failure between a batch's write and its checkpoint commit."""

import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tarmac.ml.scoring import predict
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.features import build_features
from tarmac.queries.inputs import Inputs
from tarmac.queries.training import train_and_save_baseline
from tarmac.runtime import get_shuffle_partitions
from tarmac.schemas import (
    AIRPORT_WEATHER,
    FLIGHTS_RAW,
    FLIGHTS_RAW_BY_FILE,
    WEATHER_PAGES,
    WEATHER_STATIONS,
)
from tarmac.sources.replay import replay_as_stream
from tarmac.sources.tables import Table
from tarmac.sources.warehouse import Warehouse
from tarmac.streaming import flights
from tarmac.streaming.batches import Progress, for_each_batch
from tarmac.streaming.weather import HourlyWeather
from tests.helpers import (
    assert_same_rows,
    create_df,
    weather_page,
    raw_flight,
    reading,
    settings_changed,
    fail_once_after_write,
    write_files,
)

JANUARY_6 = date(2025, 1, 6)
JUNE_2 = date(2025, 6, 2)
FIRST_FLIGHTS = [
    raw_flight(arr_delay=30.0),
    raw_flight(),
    raw_flight(op_unique_carrier="YY", origin="CCC"),
    raw_flight(fl_date=JUNE_2, cancelled=1.0, arr_delay=None),
]
LATE_FLIGHTS = [raw_flight(op_unique_carrier="YY", fl_date=None, arr_delay=15.0)] * 2
INVALID_FLIGHTS = [raw_flight(diverted=1.0)]
FLIGHT_BATCHES = [FIRST_FLIGHTS, INVALID_FLIGHTS, LATE_FLIGHTS]


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"))


@pytest.fixture
def weather(spark):
    return create_df(spark, [("AAA", JANUARY_6, 9, 0.5, 2.0, 30.0)], AIRPORT_WEATHER)


@pytest.fixture
def all_features(spark, weather):
    raw_df = create_df(spark, FIRST_FLIGHTS + LATE_FLIGHTS, FLIGHTS_RAW)
    return build_features(clean_flights(raw_df), weather)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Restart a streaming query for each input batch, injecting one failure on the first."""

    def run(start_query, table, batches, schema=FLIGHTS_RAW):
        source_dir = str(tmp_path / "inbox")
        fail_once_after_write(monkeypatch, table)
        for batch_index, rows in enumerate(batches):
            create_df(spark, rows, schema).write.mode("append").parquet(source_dir)
            stream_df = spark.readStream.schema(schema).parquet(source_dir)
            if batch_index == 0:
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return run


def test_files_are_loaded_exactly_once_regardless_of_layout_or_age(
    spark, tmp_path, progress, monkeypatch
):
    source_dir = tmp_path / "inbox"
    landing_table = Table(spark, tmp_path / "landing", FLIGHTS_RAW_BY_FILE)
    write_files(
        source_dir,
        {"a [1] 5%.csv": "origin,dest\nA,B\nA,B\n", "b.csv": "", "c.tmp": "dest\nC"},
    )
    fail_once_after_write(monkeypatch, landing_table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        flights.load_files(source_dir, landing_table, progress).awaitTermination()

    write_files(
        source_dir, {"old.csv": "Dest,Origin\nB,A\n", "short.csv": "origin,dest\nD\n"}
    )
    os.utime(source_dir / "old.csv", (1e9, 1e9))
    query = flights.load_files(
        source_dir, landing_table, Progress(progress.folder, "0 seconds"), 1
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        landing_table.read().select("file_name", "origin", "dest"),
        [
            *[("a [1] 5%.csv", "A", "B")] * 2,
            ("old.csv", "A", "B"),
            ("short.csv", "D", None),
        ],
    )


def test_streaming_features_match_batch(
    spark, tmp_path, feed, progress, weather, all_features
):
    table = Warehouse(spark, tmp_path).features
    feed(
        lambda raw_df: flights.append_features(raw_df, weather, table, progress),
        table,
        FLIGHT_BATCHES,
    )
    assert_same_rows(table.read(), all_features)


def test_stream_compacts_small_appends(
    spark, tmp_path, feed, progress, weather, all_features, monkeypatch
):
    monkeypatch.setattr("tarmac.sources.tables._WRITES_PER_COMPACTION", 2)
    table = Warehouse(spark, tmp_path).features
    batches = [FIRST_FLIGHTS, LATE_FLIGHTS[:1], LATE_FLIGHTS[1:]]
    feed(
        lambda raw_df: flights.append_features(raw_df, weather, table, progress),
        table,
        batches,
    )
    assert len(table.folders([JANUARY_6])) == 2
    assert_same_rows(table.read(), all_features)


def test_streaming_predictions_match_batch(
    spark, tiny_dir, tmp_path, feed, progress, weather, all_features
):
    model_store = train_and_save_baseline(Inputs(spark, tiny_dir).flight_features())
    table = Warehouse(spark, tmp_path).predictions
    saved_model = model_store.load()

    def start_query(raw_df):
        return flights.append_predictions(raw_df, weather, model_store, table, progress)

    feed(start_query, table, FLIGHT_BATCHES)
    assert_same_rows(
        table.read(), predict(all_features, saved_model.model, saved_model.threshold())
    )


def test_late_arriving_records_update_daily_aggregates(spark, tmp_path, feed, progress):
    daily_delays = flights.DailyOriginDelays(spark, tmp_path / "daily")
    feed(
        lambda raw_df: daily_delays.follow(raw_df, progress),
        daily_delays.table,
        FLIGHT_BATCHES,
    )
    assert_same_rows(
        daily_delays.read(),
        [
            (JANUARY_6, "AAA", 4, 3, 0, 75.0, 15.0),
            (JANUARY_6, "CCC", 1, 0, 0, 0.0, 0.0),
            (JUNE_2, "AAA", 1, 0, 1, 0.0, None),
        ],
    )


def test_late_arriving_records_update_monthly_ranking(spark, tmp_path, feed, progress):
    ranking = flights.MonthlyAirlineRank(spark, tmp_path / "ranking")
    feed(lambda raw_df: ranking.follow(raw_df, progress), ranking.table, FLIGHT_BATCHES)
    january, june = date(2025, 1, 1), date(2025, 6, 1)
    assert_same_rows(
        ranking.read(),
        [
            (january, "YY", 3, 66.67, 1),
            (january, "ZZ", 2, 50.0, 2),
            (june, "ZZ", 1, 0.0, 1),
        ],
    )


def test_late_arriving_page_replaces_only_lower_priority_readings(
    spark, tmp_path, feed, progress
):
    timestamp = "2025-01-06T09:00:00"
    second_page = weather_page(1, [reading(timestamp, "M")], offset=1001)
    first_page = weather_page(
        2, [reading(timestamp, 5), reading(timestamp, 3, "HourlyVisibility")]
    )
    revised_page = weather_page(
        3, [reading(timestamp, 6), reading(timestamp, 4, "HourlyVisibility")]
    )
    batches = [[second_page, revised_page], [weather_page(4, None)], [first_page]]

    hourly_weather = HourlyWeather(spark, tmp_path / "hourly")
    stations_df = create_df(spark, [("AAA", "S1")], WEATHER_STATIONS)

    def start_query(pages_df):
        return hourly_weather.follow(pages_df, stations_df, progress)

    feed(start_query, hourly_weather.table, batches, WEATHER_PAGES)
    assert_same_rows(hourly_weather.read(), [("AAA", JANUARY_6, 9, None, 4.0, None)])


def test_replay_delivers_all_rows_across_micro_batches(spark, tmp_path, progress):
    batch_sizes = []
    stream_df = replay_as_stream(
        spark.range(0, 100, numPartitions=1), str(tmp_path / "inbox")
    )
    for_each_batch(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count()), progress
    ).awaitTermination()
    assert sorted(batch_sizes) == [32, 34, 34]


def test_stream_loads_hidden_files_once_from_path_with_glob_characters(
    spark, tmp_path, progress
):
    landing_table = Table(spark, tmp_path / "landing", FLIGHTS_RAW_BY_FILE)
    write_files(tmp_path / "d1", {"other.csv": "origin\nXXX"})
    source_dir = write_files(
        tmp_path / "d[1]", dict.fromkeys(["a.csv", "_late.csv"], "origin\nAAA")
    )
    flights.load_files(source_dir, landing_table, progress).awaitTermination()

    with settings_changed(
        spark, {"spark.sql.streaming.noDataProgressEventInterval": "100ms"}
    ):
        query = flights.load_files(
            source_dir, landing_table, Progress(progress.folder, "200 milliseconds")
        )
        write_files(tmp_path, {"whole": "origin\nBBB"})
        os.link(tmp_path / "whole", f"{source_dir}/.b.csv")
        deadline = time.monotonic() + 60
        while len(landing_table.folders()) < 3 and time.monotonic() < deadline:
            time.sleep(0.2)
        query.stop()
    assert_same_rows(
        landing_table.read().select("file_name"), zip(["a.csv", "_late.csv", ".b.csv"])
    )


def test_late_arriving_record_selects_only_weather_for_its_origin_and_date(spark):
    days = [JANUARY_6, date(2025, 3, 3), JUNE_2]
    keys = [(code, day, 9) for code in ("AAA", "BBB") for day in days]
    weather_df = create_df(spark, keys, AIRPORT_WEATHER)
    batch = [raw_flight(fl_date=JUNE_2), raw_flight(origin="BBB")]
    matched_df = flights.get_weather_for_flights(
        clean_flights(create_df(spark, batch, FLIGHTS_RAW)), weather_df
    )
    origin_dates_df = matched_df.select("airport_code", "obs_date")
    assert_same_rows(origin_dates_df, [("AAA", JUNE_2), ("BBB", JANUARY_6)])


def test_large_batch_is_split_into_small_files_and_not_cached(
    spark, tmp_path, progress, monkeypatch
):
    monkeypatch.setattr("tarmac.sources.replay.MAX_ROWS_PER_FILE", 5)
    raw_df = create_df(
        spark, [raw_flight(distance=1.0 + n) for n in range(60)], FLIGHTS_RAW
    ).coalesce(1)
    weather_df = create_df(spark, [("AAA", JANUARY_6, 9)], AIRPORT_WEATHER)
    stream_df = replay_as_stream(raw_df, str(tmp_path / "inbox"), batches=2)
    assert len(list((tmp_path / "inbox").glob("*.parquet"))) == 12

    persisted_dfs = []
    features_table = Warehouse(spark, tmp_path).features
    monkeypatch.setattr(type(raw_df), "persist", lambda df: persisted_dfs.append(df))
    flights.append_features(
        stream_df, weather_df, features_table, progress
    ).awaitTermination()
    assert not persisted_dfs
    assert_same_rows(
        features_table.read(), build_features(clean_flights(raw_df), weather_df)
    )


def test_shuffle_partitions_scale_with_batch_size(
    spark, tmp_path, progress, monkeypatch
):
    monkeypatch.setattr(flights, "_FLIGHTS_PER_TASK", 1)
    raw_df = create_df(spark, [raw_flight()] * 300, FLIGHTS_RAW)
    stream_df = replay_as_stream(raw_df, str(tmp_path / "inbox"), batches=1)
    original_partitions = get_shuffle_partitions(spark)
    batch_partitions = []
    features_table = Warehouse(spark, tmp_path).features
    features_table.append = lambda df, _: batch_partitions.append(
        get_shuffle_partitions(df.sparkSession)
    )
    weather_df = create_df(spark, [], AIRPORT_WEATHER)
    flights.append_features(
        stream_df, weather_df, features_table, progress
    ).awaitTermination()
    assert (batch_partitions, get_shuffle_partitions(spark)) == (
        [300],
        original_partitions,
    )
