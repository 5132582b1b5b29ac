"""Shared definitions of the additive flight measures used by every report.

A summary holds only counts and sums, so it can be rolled up to a coarser grain. Every report
therefore accepts clean flights, feature rows or a finer-grained summary, and a job that publishes
many reports scans the flights once. Partial aggregation reduces skewed keys, such as a hub or a
dominant airline, to one row per task before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tarmac.functions.dates import month_start
from tarmac.functions.ratios import percent
from tarmac.operators.features import route
from tarmac.runtime import materialize
from tarmac.schemas import CAUSE_COLUMNS, DELAY_CAUSES, DOUBLE, LONG

CAUSE_MINUTES_COLUMNS = tuple(f"{cause}_minutes" for cause in DELAY_CAUSES)

# Cancelled flights count toward the total. They have no arrival delay, so averages exclude them.
_AGGREGATES = {
    "total_flights": "count(*)",
    "delayed_flights": "count_if(is_arrival_delayed)",
    "cancelled_flights": "count_if(cancelled)",
    "measured_flights": "count(arr_delay)",
    "sum_arr_delay": "sum(arr_delay)",
    **{f"{cause}_minutes": f"sum({cause}_delay)" for cause in DELAY_CAUSES},
}
MEASURE_INPUT_COLUMNS = ("is_arrival_delayed", "cancelled", "arr_delay", *CAUSE_COLUMNS)
MEASURE_TYPES = {
    name: LONG if name.endswith("_flights") else DOUBLE for name in _AGGREGATES
}


def summarize(flights: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate the measures by ``dimensions``. Spark prunes any measures that are not used.

    A dimension is any input column, or one of ``month_start``, ``airline`` and ``route``.
    """
    return (
        _with_derived_dimensions(flights, dimensions)
        .groupBy(*dimensions)
        .agg(*build_measure_aggregates(flights))
    )


def summarize_grouping_sets(
    flights: DataFrame, *grains: Sequence[str]
) -> list[DataFrame]:
    """Return one materialized summary per list of dimensions, in a single pass over the flights."""
    dimensions = list(dict.fromkeys(name for grain in grains for name in grain))
    distinct_grains = [sorted(grain) for grain in dict.fromkeys(map(frozenset, grains))]
    summaries_df = materialize(
        _with_derived_dimensions(flights, dimensions)
        .groupingSets(distinct_grains, *dimensions)
        .agg(F.grouping_id().alias("grain"), *build_measure_aggregates(flights))
    )

    def select_summary(grain: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(dimensions[::-1]) if name not in grain
        )
        return summaries_df.filter(col("grain") == grouping_id).select(
            *grain, *MEASURE_TYPES
        )

    return [select_summary(grain) for grain in grains]


def build_measure_aggregates(flights: DataFrame) -> list[Column]:
    """Build the measures' aggregate expressions for flight rows or a finer-grained summary."""
    if "total_flights" in flights.columns:
        return [F.sum(name).alias(name) for name in MEASURE_TYPES]
    return [expr(f"{aggregate} AS {name}") for name, aggregate in _AGGREGATES.items()]


def sum_minutes_by_cause(flights: DataFrame) -> DataFrame:
    """Return five rows of ``delay_cause`` and unrounded ``total_minutes``, null for empty input."""
    totals_df = summarize(flights).select(*CAUSE_MINUTES_COLUMNS).toDF(*DELAY_CAUSES)
    return totals_df.unpivot([], list(DELAY_CAUSES), "delay_cause", "total_minutes")


def delay_rate() -> Column:
    """Return the fraction of delayed flights in a summary."""
    return try_divide("delayed_flights", "total_flights").alias("delay_rate")


def cancellation_rate() -> Column:
    """Return the fraction of cancelled flights in a summary."""
    return try_divide("cancelled_flights", "total_flights").alias("cancellation_rate")


def delay_rate_pct() -> Column:
    """Return the unrounded percentage of delayed flights in a summary."""
    return percent(col("delayed_flights"), col("total_flights")).alias("delay_rate_pct")


def avg_arr_delay() -> Column:
    """Return a summary's mean arrival delay, including early flights; null if none was measured."""
    return try_divide("sum_arr_delay", "measured_flights").alias("avg_arr_delay")


def _with_derived_dimensions(
    flights: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    builders = {
        "month_start": lambda: month_start("flight_date"),
        "airline": lambda: col("op_unique_carrier"),
        "route": route,
    }
    missing_cols = [
        name for name in dimensions if name in builders and name not in flights.columns
    ]
    return flights.withColumns({name: builders[name]() for name in missing_cols})
