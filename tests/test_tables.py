from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tarmac.schemas import DATE, INT, make_struct
from tarmac.sources.storage import ConcurrentWriteError, VersionLog
from tarmac.sources.tables import Batch, Table, publish, read_table
from tests.helpers import assert_same_rows, create_df

SCHEMA = make_struct(day=DATE, n=INT)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 9) for month in (1, 2, 3))


@pytest.fixture(params=[None, "day"], ids=["plain", "monthly"])
def table(spark, tmp_path, request):
    return Table(spark, tmp_path / "table", SCHEMA, monthly_by=request.param)


@pytest.fixture
def monthly(spark, tmp_path):
    table = Table(spark, tmp_path / "table", SCHEMA, monthly_by="day")
    table.replace(create_df(spark, [(JANUARY, 1), (FEBRUARY, 2)], SCHEMA))
    return table


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("day", "date"), ("n", "int")]
    assert table.read().isEmpty()


def test_append_matches_columns_by_name(spark, table):
    table.append(
        create_df(spark, [(1, JANUARY, "extra")], "n long, day date, note string")
    )
    table.append(create_df(spark, [(2,)], "n int"))
    assert_same_rows(table.read(), [(JANUARY, 1), (None, 2)])


def test_replace_accepts_query_on_same_table(spark, table):
    table.append(create_df(spark, [(JANUARY, 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", col("n") + 1))
    assert_same_rows(table.read(), [(JANUARY, 2)])
    assert_same_rows(snapshot_df, [(JANUARY, 1)])
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(create_df(spark, [(JANUARY, 1)], SCHEMA))
    failing_col = when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).select(lit(MARCH).alias("day"), failing_col.alias("n"))
        )
    assert_same_rows(table.read(), [(JANUARY, 1)])


def test_append_is_idempotent_per_batch_id(spark, table):
    batch_ids = [
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ]
    appended_dfs = [
        table.append(create_df(spark, [(JANUARY, n)], SCHEMA), batch_id)
        for n, batch_id in enumerate(batch_ids)
    ]
    assert [df.count() for df in appended_dfs] == [1, 1, 0, 0, 1]
    assert_same_rows(table.read().select("n"), [(0,), (1,), (4,)])
    assert_same_rows(table.rows_of(Batch("a", 1)), [(JANUARY, 1)])

    table.clear()
    assert table.read().isEmpty() and not table.has(Batch("a"))


def test_compaction_limits_folder_count_and_preserves_rows_and_batch_ids(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tarmac.sources.tables._WRITES_PER_COMPACTION", 3)
    for n in range(6):
        table.append(create_df(spark, [(JANUARY, n)], SCHEMA), Batch("stream", n))
        table.compact()
        assert len(table.folders()) <= 3
    table.append(create_df(spark, [(JANUARY, 2)], SCHEMA), Batch("stream", 2))
    assert_same_rows(table.read(), [(JANUARY, n) for n in range(6)])
    assert_same_rows(table.rows_of(Batch("stream", 5)), [(JANUARY, 5)])


def test_compaction_skips_large_writes_and_does_not_restore_replaced_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tarmac.sources.tables._WRITES_PER_COMPACTION", 2)
    monkeypatch.setattr("tarmac.sources.tables._SMALL_WRITE_BYTES", 20_000)
    table = Table(spark, tmp_path / "table", SCHEMA, monthly_by="day")
    table.append(
        spark.range(20_000).select(lit(MARCH).alias("day"), F.hash("id").alias("n"))
    )
    large_write_folders = table.folders()
    table.append(create_df(spark, [(JANUARY, 1), (FEBRUARY, 2)], SCHEMA))
    table.replace_months([FEBRUARY], create_df(spark, [(JANUARY, 3)], SCHEMA))
    table.compact()
    assert (
        table.folders([MARCH]) == large_write_folders
        and len(table.folders([JANUARY])) == 1
    )
    assert_same_rows(table.read([JANUARY, FEBRUARY]), [(JANUARY, 1), (JANUARY, 3)])


def test_replace_months_does_not_rewrite_other_partitions(spark, monthly):
    january_folders = monthly.folders([JANUARY])
    monthly.replace_months([FEBRUARY], create_df(spark, [(MARCH, 3)], SCHEMA))
    assert_same_rows(monthly.read(), [(JANUARY, 1), (MARCH, 3)])
    assert_same_rows(monthly.read([MARCH]), [(MARCH, 3)])
    assert monthly.folders([JANUARY]) == january_folders


def test_merge_combines_changes_with_existing_partitions(spark, monthly):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    for _ in range(2):
        monthly.merge(
            create_df(spark, [(FEBRUARY, 5), (MARCH, 7)], SCHEMA),
            sum_by_day,
            Batch("late"),
        )
    assert_same_rows(monthly.read(), [(JANUARY, 1), (FEBRUARY, 7), (MARCH, 7)])


def test_published_table_is_readable_without_explicit_schema(spark, tmp_path):
    table = publish(create_df(spark, [(JANUARY, 1)], SCHEMA), tmp_path / "result")
    assert_same_rows(read_table(spark, table.path), [(JANUARY, 1)])
    assert_same_rows(spark.read.parquet(*table.folders()), [(JANUARY, 1)])
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path / "nothing")


def test_catalog_view_reflects_latest_published_version(spark, tmp_path):
    for n in (1, 2):
        publish(
            create_df(spark, [(JANUARY, n)], SCHEMA),
            tmp_path / "latest_result",
            "default",
        )
        assert_same_rows(spark.table("default.latest_result"), [(JANUARY, n)])


def test_version_log_rejects_duplicate_version(spark, tmp_path):
    version_log = VersionLog(spark, tmp_path)
    for version in range(1, 12):
        version_log.publish(version, {"number": version})
        assert version_log.current() == (version, {"number": version})
    with pytest.raises(ConcurrentWriteError):
        version_log.publish(11, {})
    assert version_log.current() == (11, {"number": 11})
