from datetime import date

from pyspark.sql.functions import col

from tarmac.operators.cleaning import clean_flights, get_rejected_flights, repair_dates
from tarmac.operators.quality import delivery_overlap
from tarmac.plans.flights import diagnose
from tarmac.queries.inputs import Inputs
from tarmac.schemas import FLIGHTS_CLEAN, FLIGHTS_RAW, FLIGHTS_RAW_BY_FILE
from tests.helpers import assert_same_rows, create_df, jobs_started, raw_flight, rows_of


def test_repair_fills_only_missing_dates_and_is_idempotent(spark):
    rows = [
        raw_flight(fl_date=None),
        raw_flight(month=7),
        raw_flight(fl_date=None, month=13),
    ]
    repaired_df = repair_dates(create_df(spark, rows, FLIGHTS_RAW))
    assert rows_of(repaired_df.select("fl_date")) == [
        (date(2025, 1, 6),),
        (date(2025, 1, 6),),
        (None,),
    ]
    assert_same_rows(repair_dates(repaired_df), repaired_df)


def test_delay_threshold_is_inclusive_and_defaults_to_fifteen_minutes(spark):
    raw_df = create_df(
        spark, [raw_flight(arr_delay=m) for m in (14.9, 15.0, -5.0, None)], FLIGHTS_RAW
    )

    def get_delay_flags(**options):
        return [
            row.is_arrival_delayed for row in clean_flights(raw_df, **options).collect()
        ]

    assert clean_flights(raw_df).columns == FLIGHTS_CLEAN.names
    assert get_delay_flags() == [False, True, False, False]
    assert get_delay_flags(delay_minutes=5) == [True, True, False, False]


def test_every_raw_row_is_either_clean_or_rejected(spark, awkward_dir):
    raw_df = Inputs(spark, awkward_dir).table("flights_raw")
    assert (
        clean_flights(raw_df).count() + get_rejected_flights(raw_df).count()
        == raw_df.count()
    )


def test_month_filter_does_not_fail_on_invalid_dates(spark, tmp_path):
    """The optimizer folds ``month = 1`` into the date repair, which then runs on unfiltered rows."""
    rows = [raw_flight(fl_date=None, month=month) for month in (0, 1, 13)]
    create_df(spark, rows, FLIGHTS_RAW).coalesce(1).write.parquet(str(tmp_path / "raw"))
    clean_df = clean_flights(spark.read.parquet(str(tmp_path / "raw")))
    assert clean_df.filter(col("month") == 1).count() == 1


def test_diagnose_logs_columns_and_example_rows(spark, caplog):
    caplog.set_level("INFO", "tarmac")
    diagnose(create_df(spark, [raw_flight()] * 5, FLIGHTS_RAW))
    assert ", ".join(FLIGHTS_RAW.names) in caplog.text
    assert caplog.text.count("Example row") == 3


def test_overlap_matches_stored_rows_before_earlier_files(spark):
    stored_row = raw_flight()
    new_row = raw_flight(dest="CCC")
    unique_row = raw_flight(dest=None)
    files = {
        "a.csv": [stored_row, new_row, new_row],
        "b.csv": [stored_row, new_row, unique_row],
    }
    delivered_rows = [
        row | {"file_name": name} for name, rows in files.items() for row in rows
    ]
    overlap = delivery_overlap(
        create_df(spark, delivered_rows, FLIGHTS_RAW_BY_FILE),
        create_df(spark, [stored_row] * 2, FLIGHTS_RAW),
    )
    assert_same_rows(overlap, [("a.csv", 3, 1, 0, 2), ("b.csv", 3, 1, 1, 1)])


def test_overlap_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("tarmac.operators.quality.COMPARED_ROWS_PER_TASK", 10)
    stored_rows = [raw_flight(distance=float(miles)) for miles in range(300)]
    files = {"a.csv": [-0.0, *range(250, 350)], "b.csv": [349] * 98 + [350]}
    delivered_rows = [
        raw_flight(distance=float(miles)) | {"file_name": name}
        for name, distances in files.items()
        for miles in distances
    ]
    with jobs_started(spark) as jobs:
        overlap = delivery_overlap(
            create_df(spark, delivered_rows, FLIGHTS_RAW_BY_FILE).repartition(3),
            create_df(spark, stored_rows, FLIGHTS_RAW),
        )
        assert_same_rows(overlap, [("a.csv", 101, 51, 0, 50), ("b.csv", 99, 0, 98, 1)])
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in jobs for stage in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) >= 50
