import json
from datetime import date

import pytest

from tarmac.operators.weather import (
    hourly_weather,
    split_into_month_windows,
    find_weather_gaps,
)
from tarmac.plans.weather import WeatherWindow, backfill, insert_new
from tarmac.schemas import AIRPORT_WEATHER, WEATHER_PAGES, WEATHER_STATIONS
from tarmac.sources.tables import Batch, read_table
from tarmac.sources.warehouse import Warehouse
from tarmac.sources.weather_pages import page_records, read_pages
from tests.helpers import (
    assert_same_rows,
    create_df,
    jobs_started,
    weather_page,
    reading,
    count_rows_read,
)

DAY = date(2025, 1, 6)
STORED_WEATHER_ROW = ("AAA", DAY, 9, None, None, None)


@pytest.fixture
def stations(spark):
    return create_df(spark, [("AAA", "S1"), ("BBB", "S2")], WEATHER_STATIONS)


@pytest.fixture
def weather(spark, tmp_path):
    table = Warehouse(spark, tmp_path).weather
    table.replace(create_df(spark, [STORED_WEATHER_ROW], AIRPORT_WEATHER))
    return table


def test_hourly_weather_keeps_last_reading_in_download_order(spark, stations):
    pages = [
        weather_page(
            1, [reading("2025-01-06T05:51:00", 9), reading("2025-01-06T05:10:00", 4)]
        ),
        weather_page(2, [reading("2025-01-06T06:00:00", "bad")], offset=1001),
        weather_page(
            3,
            [
                reading("2025-01-06T06:59:00", 9),
                reading("2025-01-06T07:00:00", 1, "Other"),
            ],
        ),
        weather_page(4, [reading("2025-01-06T08:00:00", "", "HourlyVisibility")]),
    ]
    assert_same_rows(
        hourly_weather(page_records(create_df(spark, pages, WEATHER_PAGES)), stations),
        [
            ("AAA", DAY, 5, None, None, 4.0),
            ("AAA", DAY, 6, None, None, None),
            ("AAA", DAY, 7, None, None, None),
            ("AAA", DAY, 8, None, 0.0, None),
        ],
    )


def test_read_pages_supports_json_lines(spark, tmp_path):
    pages_df = create_df(
        spark, [weather_page(1, [reading("2025-01-06T05:00:00", "T")])], WEATHER_PAGES
    )
    pages_df.write.json(str(tmp_path / "pages"))
    records_df = page_records(read_pages(spark, tmp_path / "pages", "json"))
    assert_same_rows(records_df, [(1, 1, 0, "S1", DAY, 5, "HourlyWindSpeed", 0.0)])


def test_month_windows_align_to_month_start_and_clamp_to_end_date(spark):
    date_ranges = [
        (date(2024, 1, 15), date(2024, 3, 10)),
        (date(2025, 3, 1), date(2025, 1, 31)),
    ]
    assert_same_rows(
        split_into_month_windows(
            create_df(spark, date_ranges, "start_date date, end_date date")
        ),
        [
            (date(2024, m, 1), date(2024, m, end_day))
            for m, end_day in ((1, 31), (2, 29), (3, 10))
        ],
    )


def test_backfill_loads_only_pending_months_and_reports_missing_months(
    spark, stations, weather, caplog
):
    days = ["2024-11-30", "2024-12-01", "2025-01-20", "2025-03-10", "2025-03-11"]
    readings = [reading(f"{day}T01:00:00", 5) for day in days]
    pages_df = create_df(
        spark,
        [weather_page(1, readings), weather_page(2, readings, "S2")],
        WEATHER_PAGES,
    )
    window = WeatherWindow(date(2024, 12, 15), date(2025, 3, 10), ["AAA", "aaa"])
    inserted_rows = [
        ("AAA", day, 1, None, None, 5.0)
        for day in (date(2024, 12, 1), date(2025, 3, 10))
    ]

    for _ in range(2):
        missing_months_df = backfill(pages_df, stations, weather, window)
        assert_same_rows(weather.read(), [STORED_WEATHER_ROW, *inserted_rows])
        assert_same_rows(
            missing_months_df, [("AAA", "S1", date(2025, 2, 1), date(2025, 2, 28))]
        )
    assert "Skipping airport aaa" in caplog.text
    assert "No weather records for 1 airport-months" in caplog.text


def test_backfill_writes_all_missing_months(spark, weather):
    stations_df = create_df(
        spark, [(f"A{n}", f"S{n}") for n in range(30)], WEATHER_STATIONS
    )
    window = WeatherWindow(date(2025, 1, 1), date(2025, 2, 28))
    backfill(create_df(spark, [], WEATHER_PAGES), stations_df, weather, window)
    assert read_table(spark, f"{weather.path}_missing").count() == 60


def test_backfill_scans_weather_table_once_even_on_rerun(spark, stations, weather):
    days = [date(2025, 1, day) for day in range(10, 30)]
    hourly_rows = [("AAA", day, hour) for day in days for hour in range(24)]
    weather.append(create_df(spark, hourly_rows, AIRPORT_WEATHER))
    pages_df = create_df(
        spark, [weather_page(1, [reading("2025-02-06T01:00:00", 5)])], WEATHER_PAGES
    )
    window = WeatherWindow(date(2025, 1, 1), date(2025, 2, 28))

    for _ in range(2):
        with jobs_started(spark) as jobs:
            missing_months_df = backfill(
                pages_df, stations, weather, window, Batch("late")
            )
        assert len(hourly_rows) < count_rows_read(spark, jobs) < 2 * len(hourly_rows)
        assert_same_rows(
            missing_months_df.select("airport_code", "month_start"),
            [("BBB", month) for month in window.months()],
        )


def test_insert_new_skips_existing_keys_and_converts_nan_to_null(spark, weather):
    rows = [("AAA", DAY, 9, 1.0, 1.0, 1.0), ("AAA", DAY, 10, float("nan"), None, 5.0)]
    inserted_row = ("AAA", DAY, 10, None, None, 5.0)
    for is_new in (True, False):
        merged_df = insert_new(create_df(spark, rows, AIRPORT_WEATHER), weather)
        assert_same_rows(
            merged_df, [(*STORED_WEATHER_ROW, False), (*inserted_row, is_new)]
        )
        assert_same_rows(weather.read(), [STORED_WEATHER_ROW, inserted_row])


def test_weather_gaps_cover_all_missing_hours_per_month(spark):
    hourly_rows = [("AAA", DAY, 22), ("AAA", DAY, 23), ("AAA", date(2025, 1, 8), 1)]
    hourly_rows += [("BBB", date(2024, 2, 1), 0), ("BBB", date(2024, 3, 31), 23)]
    assert_same_rows(
        find_weather_gaps(create_df(spark, hourly_rows, AIRPORT_WEATHER)),
        [
            ("AAA", date(2025, 1, 1), 0, 142),
            ("AAA", date(2025, 1, 7), 0, 25),
            ("AAA", date(2025, 1, 8), 2, 31 * 24 - 142 - 25 - 3),
            ("BBB", date(2024, 2, 1), 1, 29 * 24 - 1),
            ("BBB", date(2024, 3, 1), 0, 31 * 24 - 1),
        ],
    )


def test_backfill_parses_only_pages_that_may_overlap_window(
    spark, stations, weather, monkeypatch
):
    escaped_json = json.dumps({"results": [reading("2025-02-06T07:00:00", 3)]}).replace(
        "-", "\\u002d"
    )
    pages = [
        weather_page(1, [reading("2025-01-06T05:00:00", 1)]),
        weather_page(
            2, [reading("2025-01-31T23:00:00", 1), reading("2025-02-01T00:00:00", 2)]
        ),
        weather_page(3, escaped_json),
        weather_page(4, None),
    ]
    parsed_page_ids = []

    def spy_page_records(pages_df):
        parsed_page_ids.extend(row.page_id for row in pages_df.collect())
        return page_records(pages_df)

    monkeypatch.setattr("tarmac.plans.weather.page_records", spy_page_records)
    february_window = WeatherWindow(date(2025, 2, 1), date(2025, 2, 28))
    backfill(create_df(spark, pages, WEATHER_PAGES), stations, weather, february_window)
    assert sorted(parsed_page_ids) == [2, 3]
    assert_same_rows(
        weather.read(),
        [
            STORED_WEATHER_ROW,
            ("AAA", date(2025, 2, 1), 0, None, None, 2.0),
            ("AAA", date(2025, 2, 6), 7, None, None, 3.0),
        ],
    )
