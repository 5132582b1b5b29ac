"""Check approximate percentiles and distinct counts against exact values."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, lit, randn, to_date

from tarmac.operators.exploration import (
    estimate_delay_percentiles,
    estimate_route_counts,
)
from tarmac.queries import reports
from tests.helpers import run_reference_query


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def inputs(request):
    return request.getfixturevalue(request.param)


def assert_close_percentiles(estimates_df, flights_pdf: pd.DataFrame):
    delays_by_route = dict(
        list(flights_pdf.dropna(subset="arr_delay").groupby("route").arr_delay)
    )
    rows = estimates_df.collect()
    assert sorted(row.route for row in rows) == sorted(delays_by_route)
    for route, count, *estimates in rows:
        delays = delays_by_route[route].to_numpy()
        tolerance = 0.002 * count + 1
        assert count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = (delays < estimate).sum() + 1
            max_rank = (delays <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def assert_close_count(estimate: int, exact: int):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_delay_percentiles_are_within_tolerance(spark, inputs):
    flights_pdf = run_reference_query("reported_flights", inputs).to_pandas()
    assert_close_percentiles(
        reports.approx_delay_percentiles(spark, inputs), flights_pdf
    )


def test_approx_route_counts_are_within_tolerance(spark, inputs):
    flights_pdf = run_reference_query("reported_flights", inputs).to_pandas()
    groups = dict(list(flights_pdf.groupby(["airline", "month_start"])))
    groups |= {
        (airline, None): group for airline, group in flights_pdf.groupby("airline")
    }
    estimates = reports.approx_route_counts(spark, inputs).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.airline, row.month_start]
        assert row.total_flights == len(group)
        assert_close_count(row.routes, group.route.nunique())
        assert_close_count(
            row.delayed_routes, group.route[group.is_arrival_delayed].nunique()
        )


def test_error_bounds_hold_for_groups_too_large_for_exact_sketches(spark):
    flights_df = spark.range(200_000).select(
        lit("ZZ").alias("op_unique_carrier"),
        to_date(lit("2025-01-06")).alias("flight_date"),
        lit("AAA").alias("origin"),
        (col("id") % 50_000).cast("string").alias("dest"),
        exp(randn(seed=1) * 2).alias("arr_delay"),
        (col("id") < 20_000).alias("is_arrival_delayed"),
    )
    for row in estimate_route_counts(flights_df).collect():
        assert_close_count(row.routes, 50_000)
        assert_close_count(row.delayed_routes, 20_000)

    single_route_df = flights_df.withColumn("dest", lit("BBB"))
    delays_pdf = single_route_df.select("arr_delay").toPandas().assign(route="AAA-BBB")
    assert_close_percentiles(estimate_delay_percentiles(single_route_df), delays_pdf)
