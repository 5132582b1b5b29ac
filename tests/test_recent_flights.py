"""Check that filtering to the latest dates before the weather join selects the same flights."""

from datetime import date

import pytest

from tarmac.ml.scoring import build_recent_features, recent_flights
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.features import build_features
from tarmac.schemas import AIRPORT_WEATHER, FLIGHTS_RAW
from tests.helpers import assert_same_rows, create_df, raw_flight

DAYS = [date(2025, 1, day) for day in (6, 7, 8)]


@pytest.mark.parametrize(("limit", "joined"), [(1, 3), (3, 3), (4, 6), (9, 9), (10, 9)])
def test_joins_only_dates_needed_to_reach_limit(spark, limit, joined):
    flights = [
        raw_flight(fl_date=day, crs_dep_time=t)
        for day in DAYS
        for t in (900, 900, 1000)
    ]
    clean_df = clean_flights(create_df(spark, [*flights, {}], FLIGHTS_RAW))
    weather_df = create_df(
        spark, [("AAA", day, 9, 0.5, None, 20.0) for day in DAYS], AIRPORT_WEATHER
    )

    features_df = build_recent_features(clean_df, weather_df, limit)
    assert features_df.count() == joined
    expected = recent_flights(build_features(clean_df, weather_df), limit)
    assert_same_rows(recent_flights(features_df, limit), expected)
