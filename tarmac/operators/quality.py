"""Data quality checks for diagnosing missing, duplicate and inconsistent flight records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    first,
    lead,
    least,
    month,
    spark_partition_id,
    weekday,
    when,
    xxhash64,
)

from tarmac.functions.dates import minute_of_day
from tarmac.joins import broadcast_if_small
from tarmac.operators.cleaning import CLEANING_RULES, repair_dates
from tarmac.operators.summaries import summarize
from tarmac.runtime import materialize, union_by_name, compute_num_partitions
from tarmac.schemas import CAUSE_COLUMNS, FLIGHTS_RAW

# Columns referenced by the cleaning rules, plus the cancellation flag.
INSPECTED_COLUMNS = (
    "fl_date",
    "op_unique_carrier",
    "origin",
    "dest",
    "month",
    "day_of_week",
    "distance",
    "cancelled",
    "diverted",
)

# Comparing full landing rows takes about 300 bytes of task memory per row.
COMPARED_ROWS_PER_TASK = 250_000


def count_rule_passes(raw_df: DataFrame) -> DataFrame:
    """Count total rows and the rows passing each individual cleaning rule, in a single scan."""
    pass_counts = [
        count_if(expr(rule.condition)).alias(rule.name) for rule in CLEANING_RULES
    ]
    counts_df = raw_df.agg(count("*").alias("total_rows"), *pass_counts)
    return counts_df.unpivot([], counts_df.columns, "check_name", "passing_rows")


def get_example_rows(raw_df: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return a few arbitrary landing rows for inspecting the inputs to the cleaning rules."""
    return raw_df.select(*INSPECTED_COLUMNS).limit(num_rows)


def find_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Return each row that occurs more than once, with its count in ``copies``."""
    return (
        raw_df.groupBy(raw_df.columns)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def delivery_overlap(delivery_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count the rows in each delivered file that would be duplicated by loading it.

    A row is ``already_stored`` if the landing table has an identical row, and otherwise
    ``in_earlier_file`` if it appears in a file whose name sorts earlier. Dates are repaired on
    both sides, since a previous load may have repaired them. Only landing rows for the delivered
    dates are shuffled.

    One split of compressed Parquet can hold many millions of distinct rows, so rows are
    repartitioned to a fixed size per task before grouping. Duplicates are pre-aggregated within
    each split, which prevents a very frequent row from skewing one task.
    """
    columns = FLIGHTS_RAW.names
    delivery_df = materialize(repair_dates(delivery_df))
    dates_df = broadcast_if_small(
        delivery_df.select(col("fl_date").alias("day")).distinct()
    )
    stored_df = repair_dates(raw_df).join(
        dates_df, col("fl_date").eqNullSafe(col("day")), "left_semi"
    )
    combined_df = union_by_name([delivery_df, stored_df])
    num_partitions = compute_num_partitions(combined_df, COMPARED_ROWS_PER_TASK)
    key_cols = ["row_hash", *columns]
    counts_df = (
        combined_df.withColumns(
            {"row_hash": xxhash64(*columns), "split": spark_partition_id()}
        )
        .repartition(num_partitions, "row_hash", "split")
        .groupBy(*key_cols, "split", "file_name")
        .agg(count("*").alias("rows"))
        .repartition(num_partitions, "row_hash")
    )
    # Stored rows have a null file name, so they sort first.
    first_source = first("file_name").over(
        Window.partitionBy(key_cols).orderBy("file_name")
    )
    attributed_df = counts_df.withColumn("source", first_source).filter(
        col("file_name").isNotNull()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return attributed_df.groupBy("file_name").agg(
        F.sum("rows").alias("data_rows"),
        count_rows_where(col("source").isNull()).alias("already_stored"),
        count_rows_where(col("source") != col("file_name")).alias("in_earlier_file"),
        count_rows_where(col("source") == col("file_name")).alias("new_rows"),
    )


def count_inconsistencies_by_airline(clean_df: DataFrame) -> DataFrame:
    """Count flights per airline that pass cleaning but have inconsistent fields."""
    flight_date = col("flight_date")
    codes = concat("op_unique_carrier", "origin", "dest")
    attributed_minutes = sum(map(col, CAUSE_COLUMNS))
    checks = {
        "wrong_month": col("month") != month(flight_date),
        "wrong_weekday": col("day_of_week") != weekday(flight_date) + 1,
        "unusable_departure_time": minute_of_day(col("crs_dep_time")).isNull(),
        "cancelled_but_arrived": col("cancelled") & col("arr_delay").isNotNull(),
        "flown_without_arrival": ~col("cancelled") & col("arr_delay").isNull(),
        "causes_do_not_add_up": col("is_arrival_delayed")
        & (F.abs(col("arr_delay") - attributed_minutes) >= 1),
        "untidy_codes": codes.rlike("[a-z ]"),
    }
    return clean_df.groupBy(col("op_unique_carrier").alias("airline")).agg(
        count("*").alias("total_flights"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )


def find_reporting_gaps(clean_df: DataFrame) -> DataFrame:
    """Find each airline's date ranges without flights, from its first date to the table's last.

    For an airline that flies daily, a gap indicates a missing delivery. ``expected_flights`` is
    estimated from the lower of the two adjacent days' volumes, and gaps are sorted by it in
    descending order.
    """
    daily_df = materialize(summarize(clean_df, "airline", "flight_date"))
    end_date_exclusive = daily_df.agg(date_add(F.max("flight_date"), 1)).scalar()
    airline_window = Window.partitionBy("airline").orderBy("flight_date")
    next_date = coalesce(lead("flight_date").over(airline_window), end_date_exclusive)
    missing_days = datediff(next_date, "flight_date") - 1
    daily_volume = least("total_flights", lead("total_flights").over(airline_window))
    intervals_df = daily_df.select(
        "airline",
        date_add("flight_date", 1).alias("first_missing_date"),
        missing_days.alias("missing_days"),
        (missing_days * daily_volume).alias("expected_flights"),
    )
    gaps_df = intervals_df.filter(col("missing_days") > 0)
    return gaps_df.orderBy(desc("expected_flights"), "airline", "first_missing_date")
