"""Tests for multi-stage warehouse jobs, including recovery from mid-run failures."""

from datetime import date

import pytest

from tarmac import joins
from tarmac.cli import main
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.features import build_features
from tarmac.operators.quality import delivery_overlap
from tarmac.plans.load_report import load_with_report
from tarmac.plans.runs import run_stages
from tarmac.plans.warehouse import (
    LoadInput,
    WeatherInput,
    build_warehouse,
    refresh_incrementally,
)
from tarmac.plans.weather import WeatherWindow
from tarmac.queries.inputs import Inputs
from tarmac.schemas import AIRPORT_WEATHER
from tarmac.sources.flight_files import CsvFormat, FlightDelivery
from tarmac.sources.tables import Batch, read_table
from tarmac.sources.warehouse import Warehouse
from tests.helpers import (
    Stopped,
    assert_same_rows,
    run_reference_query,
    create_df,
    jobs_started,
    weather_page,
    reading,
    rows_of,
    count_rows_read,
    fail_once_after_write,
    write_files,
    write_inputs,
)

CSV_HEADER = "year,month,day_of_month,day_of_week,op_unique_carrier,origin,dest,distance,arr_delay\n"


def delivery(folder, *months):
    lines = "".join(f"2025,{month},6,1,ZZ,AAA,BBB,500,20\n" for month in months)
    return write_files(folder, {"flights.csv": CSV_HEADER + lines})


@pytest.fixture
def february_weather(tmp_path):
    pages = [weather_page(1, [reading("2025-02-06T00:10:00", 30)])]
    stations = [("AAA", "S1")]
    folder = write_inputs(
        tmp_path / "inputs", weather_pages=pages, weather_stations=stations
    )
    paths = (f"{folder}/weather_{name}.parquet" for name in ("pages", "stations"))
    return WeatherInput(*paths, WeatherWindow(date(2025, 1, 1), date(2025, 3, 31)))


def test_run_resumes_only_if_incomplete_and_settings_unchanged(spark, tmp_path):
    def run_and_record(settings: str, should_fail: bool = False) -> list[str]:
        events = []

        def run_second_stage(batch):
            if should_fail:
                raise Stopped
            events.append("second")

        stages = {
            "first": lambda batch: events.append("first"),
            "second": run_second_stage,
        }
        try:
            run_stages(spark, tmp_path, settings, stages)
        except Stopped:
            events.append("stopped")
        return events

    assert run_and_record("a", should_fail=True) == ["first", "stopped"]
    assert run_and_record("a") == ["second"]
    assert run_and_record("a", should_fail=True) == ["first", "stopped"]
    assert run_and_record("b") == ["first", "second"]


@pytest.mark.parametrize("table", ["raw", "weather", "features"])
def test_interrupted_build_resumes_without_duplicating_rows(
    spark, tmp_path, february_weather, monkeypatch, table
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    source = LoadInput(delivery(tmp_path / "in", 1, 2, 2, 13), february_weather)
    fail_once_after_write(monkeypatch, getattr(warehouse, table))
    with pytest.raises(Stopped):
        build_warehouse(warehouse, source)
    assert rows_of(build_warehouse(warehouse, source)) == [(4, 3, 3, 1, 3, 2, 3, 0)]


def test_build_is_idempotent_and_weather_is_optional(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "out")
    source = LoadInput(delivery(tmp_path / "in", 1))
    for _ in range(2):
        assert rows_of(build_warehouse(warehouse, source)) == [(1, 1, 1, 0, 1, 0, 1, 0)]


@pytest.mark.parametrize("table", ["raw", "clean", "weather", "features"])
def test_resumed_refresh_matches_full_rebuild_and_preserves_other_partitions(
    spark, tmp_path, february_weather, monkeypatch, table
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    build_warehouse(warehouse, LoadInput(delivery(tmp_path / "old", 1, 2, 3)))
    unaffected_folders = warehouse.features.folders(
        [date(2025, 1, 1), date(2025, 3, 1)]
    )

    source = LoadInput(delivery(tmp_path / "new", 2, 3, 4), february_weather)
    fail_once_after_write(monkeypatch, getattr(warehouse, table))
    with pytest.raises(Stopped):
        refresh_incrementally(warehouse, source, Batch("april"))
    features_df = refresh_incrementally(warehouse, source, Batch("april"))

    rebuilt_df = build_features(
        clean_flights(warehouse.raw.read()), warehouse.weather.read()
    )
    assert_same_rows(features_df, rebuilt_df)
    expected_wind_speeds = [
        (1, None),
        (2, 30.0),
        (2, 30.0),
        (3, None),
        (3, None),
        (4, None),
    ]
    assert_same_rows(
        features_df.select("month", "wind_speed_mph"), expected_wind_speeds
    )
    assert set(unaffected_folders) <= set(warehouse.features.folders())


def test_new_flights_and_late_weather_share_one_weather_join(
    spark, tmp_path, february_weather
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    hourly_rows = [
        ("CCC", date(2025, 2, day), hour) for day in range(1, 29) for hour in range(24)
    ]
    warehouse.weather.replace(create_df(spark, hourly_rows, AIRPORT_WEATHER))
    source = LoadInput(delivery(tmp_path / "new", 2), february_weather)
    with jobs_started(spark) as jobs:
        refresh_incrementally(warehouse, source, Batch("march"))
    # The weather table is scanned to plan the backfill, to size the join and to run the join.
    assert len(hourly_rows) < count_rows_read(spark, jobs) < 4 * len(hourly_rows)


@pytest.mark.parametrize("broadcast_rows", [0, 10], ids=["shuffled", "broadcast"])
def test_refresh_handles_duplicates_nulls_and_empty_delivery(
    spark, tmp_path, february_weather, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    refresh_incrementally(
        warehouse, LoadInput(delivery(tmp_path / "old", 2, 2)), Batch("old")
    )
    for name, months in {"odd": (1, 1, "", 13), "empty": ()}.items():
        source = LoadInput(delivery(tmp_path / name, *months), february_weather)
        assert_same_rows(
            refresh_incrementally(warehouse, source, Batch(name)).select(
                "month", "wind_speed_mph"
            ),
            [(1, None), (1, None), (2, 30.0), (2, 30.0)],
        )


def test_refresh_does_not_duplicate_rows_loaded_by_rebuild(
    spark, tmp_path, february_weather
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    folder = delivery(tmp_path / "in", 1, 2, 3)
    for command in (["ingest", folder, "--delivery", "march"], ["clean"], ["features"]):
        main([warehouse.root, *command])
    features_df = refresh_incrementally(
        warehouse, LoadInput(folder, february_weather), Batch("march")
    )
    assert_same_rows(
        features_df.select("month", "wind_speed_mph"), [(1, None), (2, 30.0), (3, None)]
    )
    assert warehouse.raw.read().count() == warehouse.clean.read().count() == 3


@pytest.mark.parametrize(
    "table, rebuilt", [("raw", "clean features"), ("clean", "features")]
)
def test_interrupted_refresh_resumes_after_intervening_rebuild(
    spark, tmp_path, monkeypatch, table, rebuilt
):
    warehouse = Warehouse(spark, tmp_path / "out")
    source = LoadInput(delivery(tmp_path / "in", 1, 2))
    fail_once_after_write(monkeypatch, getattr(warehouse, table))
    with pytest.raises(Stopped):
        refresh_incrementally(warehouse, source, Batch("march"))
    for command in rebuilt.split():
        main([warehouse.root, command])
    assert refresh_incrementally(warehouse, source, Batch("march")).count() == 2
    assert warehouse.clean.read().count() == 2


def test_already_loaded_delivery_has_no_new_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "out")
    folder = delivery(tmp_path / "in", 1, 2, 13)
    build_warehouse(warehouse, LoadInput(folder))
    flights_df = FlightDelivery.in_folder(spark, folder).flights()
    assert rows_of(delivery_overlap(flights_df, warehouse.raw.read())) == [
        ("flights.csv", 3, 3, 0, 0)
    ]


def test_catalog_tables_reflect_every_write_and_survive_failed_write(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    main([root, "expose", "flight_desk"])
    catalog_df = spark.table("flight_desk.flight_features")
    assert (
        catalog_df.isEmpty()
        and catalog_df.dtypes == Warehouse(spark, root).features.read().dtypes
    )

    main([root, "build", delivery(tmp_path / "old", 1, 2)])
    main([root, "refresh", delivery(tmp_path / "new", 2, 3), "march"])
    features_table = Warehouse(spark, root).features
    with pytest.raises(Exception, match="made-up failure"):
        features_table.replace(
            features_table.read().selectExpr(
                "int(raise_error('made-up failure')) AS month"
            )
        )
    assert_same_rows(spark.table("flight_desk.flight_features"), features_table.read())
    main([root, "features"])
    for name in ("flights_raw", "flights_clean", "flight_features"):
        assert spark.table(f"flight_desk.{name}").count() == 4


def test_load_reports_status_per_file_and_month(spark, tmp_path, february_weather):
    files = {"a.csv": "Day\n2025-02-06\nnever\n", "_empty.csv": ""}
    folder = write_files(tmp_path / "in", files)
    source = LoadInput(folder, february_weather, CsvFormat({"day": "fl_date"}))
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for february_result in [("loaded", 1), ("already_present", 0)]:
        monthly_results = enumerate([("empty", 0), february_result, ("empty", 0)], 1)
        assert_same_rows(
            load_with_report(warehouse, source),
            [
                ("flight_file", "a.csv", None, "loaded", 2, 1),
                ("flight_file", "_empty.csv", None, "empty", 0, 0),
                *(
                    ("weather_month", "AAA", date(2025, m, 1), *result, None)
                    for m, result in monthly_results
                ),
            ],
        )


def test_cli_outputs_full_result_without_truncation(spark, tmp_path, capsys):
    sql_file = tmp_path / "many.sql"
    output_path = str(tmp_path / "result")
    sql_file.write_text("SELECT id FROM range(500)")
    main([str(tmp_path), "sql", str(sql_file)])
    assert capsys.readouterr().out.split() == ["id", *map(str, range(500))]
    main([str(tmp_path), "--output", output_path, "sql", str(sql_file)])
    assert spark.read.parquet(output_path).count() == 500


def test_cli_runs_stages_individually(spark, tmp_path, february_weather, capsys):
    root = str(tmp_path / "warehouse")
    folder = delivery(tmp_path / "in", 1, 2, 13)
    sql_file = tmp_path / "wind.sql"
    sql_file.write_text(
        "SELECT concat('wind ', max(wind_speed_mph)) FROM flight_features;"
    )
    weather_args = [
        "--pages",
        february_weather.pages,
        "--stations",
        february_weather.stations,
    ]
    for command in (
        ["create-tables"],
        ["audit", folder],
        ["ingest", folder, "--delivery", "first"],
        ["watch", folder],
        ["watch", folder],
        ["diagnose"],
        ["repair"],
        ["clean"],
        ["weather", *weather_args, "--start", "2025-02-01", "--end", "2025-02-28"],
        ["features"],
        ["refresh", folder, "second"],
        ["sql", str(sql_file)],
        ["explore"],
        ["check"],
    ):
        main([root, *command])
    assert "wind 30.0" in capsys.readouterr().out
    assert Warehouse(spark, root).features.read().count() == 6
    assert (
        read_table(spark, f"{root}/exploration/delay_by_hub_size").first().total_flights
        == 6
    )
    assert read_table(spark, f"{root}/checks/reporting_gaps").first().missing_days == 30

    with pytest.raises(SystemExit, match="needs --pages"):
        main([root, "weather", *weather_args])
    with pytest.raises(SystemExit, match="No saved model"):
        main([root, "evaluate"])


def test_cli_runs_pipeline_end_to_end(spark, tiny_dir, tmp_path, capsys):
    root = str(tmp_path)
    folder = Inputs(spark, tiny_dir).delivery_folder()
    main([root, "run-all", folder, "--models", "logistic_regression"])
    main([root, "dashboard"])

    raw_df = run_reference_query("ingest_flight_files", tiny_dir)
    expected_df = run_reference_query(
        "recent_flights", tiny_dir, flights_raw=raw_df
    ).select(["route"])
    assert_same_rows(
        Warehouse(spark, root).predictions.read().select("route"), expected_df
    )
    dashboard_df = read_table(spark, tmp_path / "dashboard")
    riskiest_route = dashboard_df.filter(
        "sheet = 'top_risky_routes' AND display_order = 1"
    ).first()
    assert f"\n1,{riskiest_route.item}," in capsys.readouterr().out
