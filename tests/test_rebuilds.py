"""Check that rebuilds log the number of rows written without a second scan."""

import logging
from datetime import date

import pytest

from tarmac import joins
from tarmac.plans.warehouse import rebuild_clean, rebuild_features
from tarmac.schemas import AIRPORT_WEATHER, FLIGHTS_RAW
from tarmac.sources.warehouse import Warehouse
from tests.helpers import create_df, jobs_started, raw_flight, count_rows_read

WEATHER = [("AAA", date(2025, 1, 6), 9, None, None, 5.0)]


def create_populated_warehouse(spark, warehouse_dir, flights):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.raw.replace(create_df(spark, flights, FLIGHTS_RAW))
    warehouse.weather.replace(create_df(spark, WEATHER, AIRPORT_WEATHER))
    return warehouse


def test_rebuild_scans_flights_once(spark, tmp_path):
    warehouse = create_populated_warehouse(spark, tmp_path, [raw_flight()] * 100)
    for rebuild in (rebuild_clean, rebuild_features):
        with jobs_started(spark) as job_ids:
            rebuild(warehouse)
        assert 100 <= count_rows_read(spark, job_ids) < 200


@pytest.mark.parametrize("broadcast_rows", [0, 10], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize(
    "flights, stored",
    [
        ([], 0),
        ([raw_flight(origin=None), {}], 0),
        ([raw_flight(), raw_flight(), raw_flight(fl_date=None, month=2), {}], 3),
    ],
    ids=["empty", "all rejected", "repeats and nulls"],
)
def test_rebuild_logs_written_row_count(
    spark, tmp_path, caplog, monkeypatch, flights, stored, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    warehouse = create_populated_warehouse(spark, tmp_path, flights)
    with caplog.at_level(logging.INFO, "tarmac"):
        assert (
            rebuild_clean(warehouse).count()
            == rebuild_features(warehouse).count()
            == stored
        )
    for table in (warehouse.clean, warehouse.features):
        assert f"{table.path} now holds {stored} rows" in caplog.messages


def test_rebuild_handles_unwritten_tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert rebuild_clean(warehouse).isEmpty() and rebuild_features(warehouse).isEmpty()
