"""Test data builders and result assertions."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac.queries.inputs import INPUT_TABLES
from tarmac.queries.statements import load_statement
from tarmac.sources.tables import Table


def raw_flight(**overrides) -> dict:
    """Build a valid landing-table row for an on-time flight, with optional column overrides."""
    return {
        "year": 2025,
        "month": 1,
        "day_of_month": 6,
        "day_of_week": 1,
        "fl_date": date(2025, 1, 6),
        "op_unique_carrier": "ZZ",
        "origin": "AAA",
        "dest": "BBB",
        "crs_dep_time": 900,
        "dep_delay": 0.0,
        "crs_arr_time": 1100,
        "arr_delay": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "distance": 500.0,
    } | overrides


def feature_row(**overrides) -> dict:
    """Build a feature-table row for an on-time flight with no weather data."""
    return {
        "flight_date": date(2025, 1, 6),
        "month": 1,
        "day_of_week": 1,
        "dep_hour": 9,
        "op_unique_carrier": "ZZ",
        "origin": "AAA",
        "dest": "BBB",
        "route": "AAA-BBB",
        "distance": 500.0,
        "is_arrival_delayed": False,
    } | overrides


def reading(
    timestamp: object, value: object, datatype: str | None = "HourlyWindSpeed"
) -> dict:
    return {"date": timestamp, "datatype": datatype, "value": value}


def weather_page(
    page_id: int, content: list | str | None, station="S1", offset=1, count=None
) -> dict:
    """Build a January 2025 weather API page from a list of records or a raw response body."""
    if isinstance(content, list):
        metadata = {"resultset": {"count": len(content) if count is None else count}}
        content = json.dumps({"metadata": metadata, "results": content})
    return {
        "page_id": page_id,
        "station_id": station,
        "month_start": date(2025, 1, 1),
        "page_offset": offset,
        "fetched_at": datetime(2025, 4, 1),
        "response_body": content,
    }


def prediction_log_row(
    model: str, probability: float, delayed: bool | None, **overrides
) -> dict:
    return {
        "model_name": model,
        "flight_date": date(2025, 2, 3),
        "route": "AAA-BBB",
        "actual_is_delayed": delayed,
        "predicted_delay_probability": probability,
    } | overrides


def create_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_inputs(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@contextmanager
def settings_changed(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def count_rows_read(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the number of rows the given jobs read from storage."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_once_after_write(monkeypatch: pytest.MonkeyPatch, table: Table) -> None:
    """Patch the table so that its next write succeeds and then raises ``Stopped``."""
    original_write = table._write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        monkeypatch.setattr(table, "_write", original_write)
        raise Stopped

    monkeypatch.setattr(table, "_write", write_then_fail)


def run_reference_query(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL statement in DuckDB, optionally overriding some input tables."""
    with duckdb.connect() as conn:
        for table_name in INPUT_TABLES:
            override = overrides.get(table_name)
            table = (
                pq.read_table(f"{data_dir}/{table_name}.parquet")
                if override is None
                else override
            )
            conn.register(table_name, table)
        return pa.table(conn.sql(load_statement(name)))


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return list(map(tuple, result))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats within tolerance."""
    actual, expected = (
        sorted(rows_of(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def pairwise_auc(labels: Iterable, scores: Iterable[float]) -> float | None:
    """Compute ROC AUC, the fraction of correctly ranked delayed/on-time pairs, from mean ranks."""
    ranks = pd.Series(list(scores)).rank()
    is_delayed = pd.Series(list(labels)).astype(bool)
    n_delayed = int(is_delayed.sum())
    n_on_time = int((~is_delayed).sum())
    if not (n_delayed and n_on_time):
        return None
    return float(ranks[is_delayed].sum() - n_delayed * (n_delayed + 1) / 2) / (
        n_delayed * n_on_time
    )


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return 1, round(value, 7)
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
