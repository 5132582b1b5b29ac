"""Test the delay pattern and reporting gap operators against hand-computed results."""

from datetime import date, timedelta

from tarmac.operators import patterns, quality
from tarmac.schemas import FLIGHT_FEATURES
from tests.helpers import assert_same_rows, feature_row, create_df

NEW_YEAR = date(2025, 1, 1)


def make_daily_flights(
    day_offset: int, count: int, delayed: int = 0, **overrides
) -> list[dict]:
    flight_date = NEW_YEAR + timedelta(day_offset)
    return [
        feature_row(
            flight_date=flight_date, is_arrival_delayed=i < delayed, **overrides
        )
        for i in range(count)
    ]


def test_delay_on_boundary_falls_in_upper_bucket(spark):
    rows = [feature_row(arr_delay=delay) for delay in (-16.0, 14.9, 15.0, 9999.0, None)]
    assert_same_rows(
        patterns.compute_delay_distribution(
            create_df(spark, rows, FLIGHT_FEATURES)
        ).drop("airline", "flights"),
        [(None, 0.25, 1.0), (0.0, 0.25, 0.75), (15.0, 0.25, 0.5), (180.0, 0.25, 0.25)],
    )


def test_correlations_skip_missing_values_and_constant_columns(spark):
    delays = [
        (0.0, 5.0),
        (10.0, -15.0),
        (20.0, -35.0),
        (None, 7.0),
        (float("inf"), 7.0),
    ]
    rows = [
        feature_row(dep_delay=dep_delay, arr_delay=arr_delay)
        for dep_delay, arr_delay in delays
    ]
    columns = ["dep_delay", "distance", "precip_in"]
    assert_same_rows(
        patterns.compute_delay_correlations(
            create_df(spark, rows, FLIGHT_FEATURES), columns
        ),
        [
            ("dep_delay", 3, -1.0, -2.0),
            ("distance", 5, None, None),
            ("precip_in", 0, None, None),
        ],
    )


def test_hub_size_thresholds_are_inclusive(spark):
    flight_counts = {"AAA": 395, "BBB": 4, "CCC": 1}
    rows = [
        row
        for code, n in flight_counts.items()
        for row in make_daily_flights(0, n, origin=code)
    ]
    summary_df = patterns.summarize_delay_by_hub_size(
        create_df(spark, rows, FLIGHT_FEATURES)
    )
    assert_same_rows(
        summary_df.select(summary_df.columns[:3]), [("large", 2, 399), ("medium", 1, 1)]
    )


def test_disrupted_days_use_rolling_baseline_per_airport(spark):
    rows = [
        *make_daily_flights(0, 100, delayed=10),
        *make_daily_flights(28, 20, delayed=12),
        *make_daily_flights(57, 20, delayed=20),
        *make_daily_flights(0, 100, delayed=50, origin="BBB"),
        *make_daily_flights(28, 20, delayed=12, origin="BBB"),
        *make_daily_flights(0, 100, origin="CCC"),
        *make_daily_flights(1, 9, delayed=9, origin="CCC"),
        *make_daily_flights(0, 300, origin="DDD"),
        *make_daily_flights(1, 10, delayed=1, origin="DDD"),
    ]
    assert_same_rows(
        patterns.detect_disrupted_days(create_df(spark, rows, FLIGHT_FEATURES)),
        [("AAA", date(2025, 1, 29), 20, 0, 0.6, 11 / 102, 12 - 20 * 11 / 102)],
    )


def test_reporting_gaps_are_per_airline_and_include_trailing_gaps(spark):
    rows = [
        *make_daily_flights(0, 9),
        *make_daily_flights(1, 5),
        *make_daily_flights(5, 7),
        *make_daily_flights(3, 1, op_unique_carrier="YY"),
    ]
    gaps_df = quality.find_reporting_gaps(create_df(spark, rows, FLIGHT_FEATURES))
    assert gaps_df.collect() == [
        ("ZZ", date(2025, 1, 3), 3, 15),
        ("YY", date(2025, 1, 5), 2, 2),
    ]
