"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from tarmac import joins
from tarmac.queries import dashboard, evaluation, loading, reports, weather
from tarmac.queries.inputs import Inputs
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    jobs_started,
    settings_changed,
)


def get_executed_plan(df: DataFrame) -> str:
    with settings_changed(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    final_plan_lines, initial_plan_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth < initial_plan_depth:
            initial_plan_depth = None
        if initial_plan_depth is None and "== Initial Plan ==" in line:
            initial_plan_depth = depth
        if initial_plan_depth is None:
            final_plan_lines.append(line)
    return "\n".join(final_plan_lines)


@pytest.mark.parametrize(
    "query",
    [
        loading.diagnose_raw_flights,
        reports.delay_cause_breakdown,
        reports.airports_above_average,
        reports.delay_drilldown,
        reports.approx_route_counts,
        dashboard.worst_airline_and_airport,
    ],
)
def test_flights_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("FileScan parquet") == 1
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(reports.delay_by_airline(spark, data_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "GreaterThan(distance,0.0)" in pushed_filters
        and "IsNull(diverted)" in pushed_filters
    )
    assert (
        "arr_delay" in read_schema
        and "carrier_delay" not in read_schema
        and "crs_dep_time" not in read_schema
    )


def test_weather_json_is_parsed_once(spark, data_dir):
    assert (
        get_executed_plan(weather.parse_weather_records(spark, data_dir)).count(
            "from_json"
        )
        == 1
    )


def test_pending_weather_months_avoids_cross_join(spark, data_dir):
    plan = get_executed_plan(weather.pending_weather_months(spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_top_routes_are_limited_before_shuffle(spark, data_dir):
    plan = get_executed_plan(dashboard.top_risky_routes(spark, data_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_roc_curve_avoids_single_partition_exchange(spark, data_dir):
    assert "SinglePartition" not in get_executed_plan(
        evaluation.roc_curve(spark, data_dir)
    )


def test_legs_are_column_pruned_and_shuffled_before_explode(spark, data_dir):
    plan = get_executed_plan(reports.aircraft_delay_history(spark, data_dir))
    events_plan, legs_plan = plan.split("Generate posexplode")
    assert "Exchange" not in events_plan
    assert not re.search("distance|late_aircraft_delay", legs_plan)
    # Legs must be deduplicated before all rows for a skewed tail number are shuffled to one task.
    assert re.search(r"hashpartitioning\(tail_number\S+ scheduled_departure", legs_plan)


def test_weather_is_broadcast_only_when_small(spark, data_dir, monkeypatch):
    inputs = Inputs(spark, data_dir)
    assert "BroadcastHashJoin" in get_executed_plan(inputs.flight_features())

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    features_df = inputs.flight_features()
    assert "Broadcast" not in get_executed_plan(features_df)
    assert_same_rows(
        features_df, run_reference_query("rebuild_flight_features", data_dir)
    )


@pytest.mark.parametrize("query", [weather.weather_coverage, reports.delay_by_weather])
def test_weather_reports_aggregate_flights_before_large_join(
    spark, data_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    result_df = query(spark, data_dir)
    join_input_plan = re.split(
        r"SortMergeJoin \[origin\S+ flight_date", get_executed_plan(result_df)
    )[1]
    assert re.search(
        r"HashAggregate\(keys=\[origin\S+ flight_date\S+ dep_hour", join_input_plan
    )
    assert_same_rows(result_df, run_reference_query(query.__name__, data_dir))


def test_skewed_join_keys_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    id_col = col("id")
    join_key = (
        when(id_col % 3 == 0, 7).when(id_col % 3 == 1, -1).when(id_col > 2, id_col)
    )
    df = spark.range(0, 60_000, numPartitions=8).select("id", join_key.alias("key"))
    lookup_df = spark.range(30_000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )

    with settings_changed(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = joins.look_up(df, lookup_df, ["key"])
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
        assert max(joined_df.rdd.glom().map(len).collect()) < 6_000


def test_sql_loads_only_referenced_tables(spark, data_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with jobs_started(spark) as jobs:
        loading.sql_over_tables(spark, data_dir, "SELECT 1")
    assert not jobs


def test_large_lookup_join_bounds_partition_size_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_TASK", 100, raising=False)
    id_col = col("id")
    df = spark.range(40_000).select("id", nullif(id_col % 8000, lit(3)).alias("key"))
    lookup_df = spark.range(5000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )

    joined_df = joins.look_up(df, lookup_df, ["key"])
    assert "Sort" not in get_executed_plan(joined_df)
    assert joined_df.rdd.getNumPartitions() >= 50
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
