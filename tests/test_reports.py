"""Check report thresholds, tie-breaking and sort order against hand-computed results."""

import pytest
from pyspark.sql.functions import col

from tarmac.operators import dashboard, exploration, reports
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.summaries import MEASURE_TYPES
from tarmac.plans.publishing import publish_reports, refresh_dashboard
from tarmac.queries.inputs import Inputs
from tarmac.schemas import DATE, FLIGHTS_RAW, STRING, make_struct
from tarmac.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    create_df,
    raw_flight,
    rows_of,
)


def summary(spark, **counts_by_code: tuple[int, int]):
    """Build a summary from (delayed, total) counts, using each code as airline, origin and route."""
    schema = make_struct(
        month_start=DATE, airline=STRING, origin=STRING, route=STRING, **MEASURE_TYPES
    )
    rows = [
        (None, code, code, code, total, delayed)
        for code, (delayed, total) in counts_by_code.items()
    ]
    return create_df(spark, rows, schema)


def test_cancelled_flights_count_in_rates_but_not_in_means(spark):
    raw_rows = [raw_flight(arr_delay=30.0), raw_flight(arr_delay=-10.0)]
    raw_rows.append(raw_flight(arr_delay=None, cancelled=1.0))
    report_df = reports.delay_by_origin(
        clean_flights(create_df(spark, raw_rows, FLIGHTS_RAW))
    )
    assert rows_of(report_df) == [("AAA", 3, 33.33, 10.0)]


def test_equal_rounded_rates_share_a_rank(spark):
    ranking_df = reports.monthly_airline_rank(
        summary(spark, C=(1, 4), B=(3333, 10_000), A=(1, 3))
    )
    assert rows_of(ranking_df.select("airline", "delay_rank")) == [
        ("A", 1),
        ("B", 1),
        ("C", 3),
    ]


def test_min_flight_thresholds_are_inclusive(spark):
    routes_df = reports.worst_routes(summary(spark, A=(99, 99), B=(1, 100)))
    assert [row.route for row in routes_df.collect()] == ["B"]
    origins_df = summary(spark, A=(499, 499), B=(251, 500), C=(250, 1000), D=(0, 2001))
    assert rows_of(reports.airports_above_average(origins_df)) == [
        ("B", 500, 50.2, 25.0, 25.2)
    ]


def test_above_average_comparison_is_exact_for_large_counts(spark):
    origins_df = summary(spark, A=(10**12 + 1, 4 * 10**12), B=(10**12, 4 * 10**12))
    assert rows_of(reports.airports_above_average(origins_df)) == [
        ("A", 4 * 10**12, 25.0, 25.0, 0.0)
    ]


def test_top_n_breaks_ties_by_ascending_airport_code(spark):
    origins_df = summary(
        spark, **{f"A{number:02}": (500, 1000) for number in range(25, 0, -1)}
    )
    worst_df = exploration.get_worst_busy_airports(origins_df)
    assert [row.origin for row in worst_df.collect()] == [
        f"A{n:02}" for n in range(1, 21)
    ]


def test_min_flight_filter_applies_before_or_after_top_n(spark):
    origins_df = summary(spark, A=(9, 9), B=(1, 100), C=(50, 100))

    def get_worst_airport(**options):
        rows = dashboard.find_worst_airline_and_airport(origins_df, **options).collect()
        return [row.code for row in rows if row.kind == "airport"]

    def get_top_two_airports(**options):
        top_df = dashboard.get_most_delayed_airports(
            origins_df, "origin", count=2, **options
        )
        return [row.airport for row in top_df.collect()]

    assert get_worst_airport() == ["C"]
    assert get_worst_airport(floor_first=False) == []
    assert get_top_two_airports() == ["C", "B"]
    assert get_top_two_airports(alphabetical=True, floor_first=False) == ["B"]


@pytest.mark.parametrize(
    "report, key",
    [
        (reports.delay_by_airline, lambda r: (-r.delay_rate_pct, r.airline)),
        (reports.delay_by_origin, lambda r: (-r.delay_rate_pct, r.origin_airport)),
        (reports.delay_by_hour, lambda r: r.dep_hour),
        (reports.delay_by_weekday, lambda r: r.day_of_week),
        (reports.delay_cause_breakdown, lambda r: (-r.total_minutes, r.delay_cause)),
        (reports.worst_routes, lambda r: (-r.delay_rate_pct, r.route)),
        (reports.monthly_trend, lambda r: r.month_start),
        (
            reports.cancellation_by_airline,
            lambda r: (-r.cancellation_rate_pct, r.airline),
        ),
        (reports.monthly_airline_rank, lambda r: (r.month_start, r.delay_rank)),
        (reports.airports_above_average, lambda r: (-r.pct_points_above_avg, r.origin)),
    ],
)
def test_reports_are_sorted(spark, data_dir, report, key):
    rows = report(Inputs(spark, data_dir).clean_flights()).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=key)


def test_republishing_overwrites_every_report(spark, data_dir, empty_dir, tmp_path):
    for input_dir in (data_dir, empty_dir):
        published_reports = publish_reports(
            Inputs(spark, input_dir).flight_features(), tmp_path
        ).collect()
        assert len(published_reports) == 10
        for name in (row.report_name for row in published_reports):
            assert_same_rows(
                read_table(spark, tmp_path / name), run_reference_query(name, input_dir)
            )


def test_dashboard_stores_display_order_per_sheet(spark, data_dir, tmp_path):
    inputs = Inputs(spark, data_dir)
    flights_df = inputs.clean_flights()
    scores_df = inputs.table("flight_scores")
    sheets_df = refresh_dashboard(flights_df, scores_df, None, tmp_path)
    sheets_by_name = dict(
        list(sheets_df.orderBy(col("display_order")).toPandas().groupby("sheet"))
    )

    assert len(sheets_by_name) == 13
    assert list(sheets_by_name.pop("delay_causes")["item"]) == list(
        dashboard.CAUSE_DISPLAY_ORDER
    )
    assert sheets_by_name.pop("top_origins").amount.is_monotonic_increasing
    for sheet in sheets_by_name.values():
        assert list(sheet.display_order) == list(range(1, len(sheet) + 1))
        assert sheet.amount.dropna().is_monotonic_decreasing
