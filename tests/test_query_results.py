"""Check that queries with a SQL equivalent return the same rows as their DuckDB reference."""

from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import regexp_replace

from tarmac.queries import (
    dashboard,
    evaluation,
    loading,
    preparation,
    reports,
    statements,
    streams,
    weather,
)
from tarmac.queries.inputs import Inputs
from tarmac.runtime import run_concurrently
from tests.awkward_inputs import MARCH_DATE_FIELDS
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    run_reference_query,
    raw_flight,
    rows_of,
    write_inputs,
)

JANUARY_TO_FEBRUARY = date(2025, 1, 1), date(2025, 2, 28)
QUERIES_WITH_SQL = {
    name: getattr(module, name)
    for module in (
        dashboard,
        evaluation,
        loading,
        preparation,
        reports,
        streams,
        weather,
    )
    for name in sorted(statements.names())
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def on_all_inputs(spark, data_dir, awkward_dir, empty_dir):
    """Run a check on the sample, edge-case and empty datasets, each in its own session."""
    sessions = {
        input_dir: spark.newSession()
        for input_dir in (data_dir, awkward_dir, empty_dir)
    }

    def run(check):
        def check_dataset(input_dir):
            try:
                check(sessions[input_dir], input_dir)
            except Exception as error:
                raise AssertionError(f"Wrong for the tables in {input_dir}") from error

        run_concurrently(spark, check_dataset, sessions)

    return run


def between(hourly_weather: pa.Table, start_date: date, end_date: date) -> pa.Table:
    return hourly_weather.filter(
        (pc.field("obs_date") >= start_date) & (pc.field("obs_date") <= end_date)
    )


def test_warehouse_row_counts_match_reference_stages(on_all_inputs):
    def check(spark, input_dir):
        raw = run_reference_query("ingest_flight_files", input_dir)
        hourly_weather = run_reference_query("hourly_weather", input_dir)
        loaded_weather = between(hourly_weather, date(2025, 1, 1), date(2025, 2, 28))
        expected = run_reference_query(
            "stage_row_counts",
            input_dir,
            flights_raw=raw,
            airport_weather=loaded_weather,
        )
        assert_same_rows(loading.build_warehouse(spark, input_dir), expected)

    on_all_inputs(check)


def test_incremental_refresh_matches_full_rebuild(on_all_inputs):
    def check(spark, input_dir):
        backfill_weather = run_reference_query("weather_of_missing_months", input_dir)
        incoming = {
            "flights_raw": run_reference_query("ingest_flight_files", input_dir),
            "airport_weather": between(
                backfill_weather, date(2025, 2, 1), date(2025, 3, 31)
            ),
        }
        existing = {name: Inputs(spark, input_dir).table(name) for name in incoming}
        combined = {
            name: create_arrow_table(rows_of(df) + rows_of(incoming[name]), df.schema)
            for name, df in existing.items()
        }
        expected = run_reference_query("rebuild_flight_features", input_dir, **combined)
        assert_same_rows(
            loading.refresh_features_incrementally(spark, input_dir), expected
        )

    on_all_inputs(check)


@pytest.mark.parametrize(
    "name",
    [
        "impute_weather_medians",
        "standardize_numeric_features",
        "encode_categories",
        "assemble_features",
        "feature_drift",
        "class_balance",
    ],
)
def test_preparation_handles_single_flight_after_training_period(spark, tmp_path, name):
    input_dir = write_inputs(
        tmp_path, flights_raw=[raw_flight(**MARCH_DATE_FIELDS, arr_delay=20.0)]
    )
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, input_dir), run_reference_query(name, input_dir)
    )


def test_catalog_reflects_tables_before_and_after_load(on_all_inputs):
    def check(spark, input_dir):
        backfill_weather = between(
            run_reference_query("weather_of_missing_months", input_dir),
            *JANUARY_TO_FEBRUARY,
        )
        incoming = {
            "flights_raw": run_reference_query("ingest_flight_files", input_dir),
            "airport_weather": backfill_weather,
        }
        existing = {name: Inputs(spark, input_dir).table(name) for name in incoming}
        scores = Inputs(spark, input_dir).table("flight_scores").toArrow()
        scores = scores.filter(pc.field("model_name") == "boosted_trees")
        expected = []
        for phase, load_count in (("before", 0), ("after", 1)):
            tables = {
                name: create_arrow_table(
                    rows_of(df) + load_count * rows_of(incoming[name]), df.schema
                )
                for name, df in existing.items()
            }
            tables |= {
                "flights_clean": run_reference_query(
                    "rebuild_clean_flights", input_dir, **tables
                ),
                "flight_features": run_reference_query(
                    "rebuild_flight_features", input_dir, **tables
                ),
                "delay_predictions": scores if load_count else scores.slice(0, 0),
            }
            for name, table in tables.items():
                (date_column,) = (
                    column for column in table.columns if column.type == pa.date32()
                )
                expected.append(
                    (
                        phase,
                        name,
                        len(table),
                        table.num_columns,
                        pc.max(date_column).as_py(),
                    )
                )
        assert_same_rows(loading.publish_warehouse_tables(spark, input_dir), expected)

    on_all_inputs(check)


def test_load_report_totals_match_rows_added(on_all_inputs):
    def check(spark, input_dir):
        report = loading.load_report(spark, input_dir).toPandas()
        file_report, month_report = (
            report[report.kind == kind] for kind in ("flight_file", "weather_month")
        )
        backfill_weather = between(
            run_reference_query("weather_of_missing_months", input_dir),
            *JANUARY_TO_FEBRUARY,
        )
        normalized_line = regexp_replace("line_text", "(?i)flightdate", "fl_date")
        lines_df = (
            Inputs(spark, input_dir)
            .table("flight_csv_lines")
            .withColumn("line_text", normalized_line)
        )
        loaded_flights = run_reference_query(
            "ingest_flight_files", input_dir, flight_csv_lines=lines_df.toArrow()
        )
        assert len(file_report) == len(
            run_reference_query("audit_flight_files", input_dir)
        )
        assert file_report.rows_added.sum() == len(loaded_flights)
        assert (
            file_report.rows_without_date.sum() == loaded_flights["fl_date"].null_count
        )
        assert (
            len(month_report)
            == 2 * Inputs(spark, input_dir).table("weather_stations").count()
        )
        assert month_report.rows_added.sum() == len(backfill_weather)

    on_all_inputs(check)


def test_redelivery_overlap_matches_delivery_overlap_reference(spark, data_dir):
    lines = Inputs(spark, data_dir).table("redelivered_csv_lines").toArrow()
    expected = run_reference_query("delivery_overlap", data_dir, flight_csv_lines=lines)
    assert pc.sum(expected["already_stored"]).as_py() > 0
    assert_same_rows(loading.redelivery_overlap(spark, data_dir), expected)
