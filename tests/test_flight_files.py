"""Tests for flight CSV ingestion. All data is synthetic, and some is deliberately malformed."""

import csv
import io
import random
from datetime import date

import pytest

from tarmac.plans.flights import append_delivery, ingest
from tarmac.schemas import FLIGHT_CSV_LINES, FLIGHTS_RAW
from tarmac.sources.flight_files import CsvFormat, FlightDelivery
from tarmac.sources.replay import restore_files
from tarmac.sources.tables import Batch, Table
from tests.awkward_inputs import BYTE_ORDER_MARK
from tests.helpers import (
    assert_same_rows,
    create_df,
    jobs_started,
    settings_changed,
    write_files,
)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": "ORIGIN,DEST,Air Time\r\nAAA,BBB,61\r\n",
        "b 100%+[ü].csv": BYTE_ORDER_MARK
        + '"Dest",Reporting_Airline,origin\nCCC,ZZ,DDD',
        "c.txt": "origin\nEEE\n",
    }
    flights = FlightDelivery.in_folder(spark, write_files(tmp_path, files)).flights()
    assert_same_rows(
        flights.select("file_name", "origin", "dest", "air_time", "op_unique_carrier"),
        [
            ("a.csv", "AAA", "BBB", 61.0, None),
            ("b 100%+[ü].csv", "DDD", "CCC", None, "ZZ"),
        ],
    )


def test_parses_quotes_missing_values_and_ragged_lines(spark, tmp_path):
    lines = [
        '"a ""b"", c", x ',
        '"NA",""',
        "NULL,na",
        "short",
        "a,b,c",
        "  ",
        "a\\,#b",
        ",",
    ]
    folder = write_files(tmp_path, {"a.csv": "\n".join(["origin,dest", *lines])})
    assert_same_rows(
        FlightDelivery.in_folder(spark, folder).flights().select("origin", "dest"),
        [
            ('a "b", c', " x "),
            (None, None),
            (None, "na"),
            ("short", None),
            ("a", "b"),
            ("a\\", "#b"),
            (None, None),
        ],
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_text_round_trips_through_csv_writer(spark, tmp_path, quoting):
    rng = random.Random(4)

    def random_text() -> str:
        return "".join(rng.choices(',,"""\\# \tab;\'Ö✈', k=rng.randrange(5)))

    rows = [(random_text(), random_text(), random_text()) for _ in range(5000)]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [("origin", "remarks", "dest"), *rows]
    )
    delivery = FlightDelivery.in_folder(
        spark, write_files(tmp_path, {"a.csv": buffer.getvalue()})
    )
    expected = [(origin or None, dest or None) for origin, _, dest in rows]
    assert_same_rows(delivery.flights().select("origin", "dest"), expected)


def test_ignores_any_number_of_extra_fields(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "origin,dest\nAAA,BBB" + ",x" * 50_000})
    flights = FlightDelivery.in_folder(spark, folder).flights()
    assert_same_rows(flights.select("origin", "dest"), [("AAA", "BBB")])


def test_audit_lists_empty_files_and_load_logs_warnings(spark, tmp_path, caplog):
    full_header = ",".join(FLIGHTS_RAW.names)
    files = {
        "zero_bytes.csv": "",
        "header_only.csv": full_header,
        "complete.csv": full_header + "\n\n1\n1\n",
        "partial.csv": full_header.replace("fl_date", "FlightDate").replace(",dest", "")
        + "\n1",
    }
    delivery = FlightDelivery.in_folder(spark, write_files(tmp_path, files))
    assert_same_rows(
        delivery.audit(),
        [
            ("zero_bytes.csv", 0, full_header, True),
            ("header_only.csv", 0, "", True),
            ("complete.csv", 2, "", False),
            ("partial.csv", 1, "fl_date,dest", False),
        ],
    )
    assert delivery.flights().count() == 3
    assert "partial.csv lacks the columns fl_date,dest" in caplog.text
    assert "Skipping header_only.csv" in caplog.text
    assert "Skipping zero_bytes.csv" in caplog.text
    assert "complete.csv" not in caplog.text


def test_ingest_raises_when_folder_has_no_csv_files(spark, tmp_path):
    landing_table = Table(spark, tmp_path / "landing", FLIGHTS_RAW)
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        ingest(write_files(tmp_path / "in", {"notes.txt": "hello"}), landing_table)


def test_file_split_across_partitions_uses_single_header(spark, tmp_path, monkeypatch):
    rows = [(number, f"A{number}") for number in range(3000)]
    text = "dep_time,origin\n" + "".join(f"{number},{code}\n" for number, code in rows)
    folder = write_files(tmp_path, {"large.csv": text})
    monkeypatch.setattr("tarmac.joins.MAX_BROADCAST_ROWS", 0)
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        delivery = FlightDelivery.in_folder(spark, folder)
        assert_same_rows(delivery.flights().select("dep_time", "origin"), rows)
        assert delivery.audit().first().data_rows == len(rows)


def test_large_archived_file_is_restored_in_parts(spark, tmp_path):
    lines = [
        ("a/b:c.csv", 5, "origin"),
        *(("a/b:c.csv", n, f"A{n}") for n in range(6, 100)),
    ]
    random.Random(0).shuffle(lines)
    restore_files(
        create_df(spark, lines, FLIGHT_CSV_LINES), str(tmp_path), lines_per_part=10
    )

    assert len(list(tmp_path.glob("*/part=*"))) == 10
    delivery = FlightDelivery.in_folder(spark, tmp_path)
    expected = [("a/b:c.csv", f"A{n}") for n in range(6, 100)]
    assert_same_rows(delivery.flights().select("file_name", "origin"), expected)
    assert_same_rows(
        delivery.audit().select("file_name", "data_rows"), [("a/b:c.csv", 94)]
    )


def test_append_delivery_is_idempotent_only_with_batch_id(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.csv": "fl_date\n2025-02-03\n"})
    landing_table = Table(spark, tmp_path / "landing", FLIGHTS_RAW)
    february = date(2025, 2, 1)
    assert_same_rows(
        append_delivery(folder, landing_table, Batch("monday")), [(february, 0, 1, 1)]
    )
    assert_same_rows(
        append_delivery(folder, landing_table, Batch("monday")), [(february, 1, 0, 1)]
    )
    assert_same_rows(append_delivery(folder, landing_table), [(february, 1, 1, 2)])


def test_files_spark_treats_as_hidden_are_loaded_and_audited(spark, tmp_path):
    names = ["a.csv", "_late.csv", ".b.csv", "_x=1.csv"]
    folder = write_files(tmp_path, dict.fromkeys(names, "dest\nB"))
    delivery = FlightDelivery.in_folder(spark, folder)
    assert_same_rows(
        delivery.flights().select("file_name", "dest"), [(n, "B") for n in names]
    )
    assert_same_rows(
        delivery.audit().select("file_name", "data_rows"), [(n, 1) for n in names]
    )


def test_folder_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    write_files(tmp_path / "d1", {"other.csv": "origin\nXXX"})
    folder = write_files(tmp_path / "d[1]", {"a.csv": "origin\nA"})
    delivery = FlightDelivery.in_folder(spark, folder)
    assert_same_rows(delivery.flights().select("file_name", "origin"), [("a.csv", "A")])


def test_supports_custom_column_aliases_and_date_formats(spark, tmp_path):
    lines = ["Flug Datum", "3.2.2025", "20250204", "2025-02-05", "3x2x2025"]
    folder = write_files(tmp_path, {"a.csv": "\n".join(lines)})
    csv_format = CsvFormat({"flug_datum": "fl_date"}, ["d.M.yyyy", "yyyyMMdd"])
    dates = (
        FlightDelivery.in_folder(spark, folder, csv_format).flights().select("fl_date")
    )
    assert_same_rows(dates, zip([date(2025, 2, 3), date(2025, 2, 4), None, None]))


def test_load_scans_files_once_without_sorting(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "origin\nAAA", "b.csv": "dest\nBBB"})
    with jobs_started(spark) as jobs:
        flights = FlightDelivery.in_folder(spark, folder).flights()
    plan = flights._jdf.queryExecution().executedPlan().toString()
    assert not jobs and plan.count("FileScan") == 1 and "Sort" not in plan
