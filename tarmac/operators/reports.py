"""The ten standard delay reports. Rates are percentages, and all values are rounded for display."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, struct

from tarmac.functions.ratios import rounded_percent, rounded_ratio
from tarmac.operators.summaries import (
    sum_minutes_by_cause,
    summarize,
    summarize_grouping_sets,
)


def delay_by_airline(flights: DataFrame) -> DataFrame:
    """Return the arrival delay rate per airline, highest first."""
    return (
        summarize(flights, "airline")
        .select("airline", "total_flights", "delayed_flights", _delay_rate())
        .orderBy(desc("delay_rate_pct"), "airline")
    )


def delay_by_origin(flights: DataFrame) -> DataFrame:
    """Return the arrival delay rate per origin airport, highest first, with no minimum volume."""
    return (
        summarize(flights, "origin")
        .withColumnRenamed("origin", "origin_airport")
        .select("origin_airport", "total_flights", _delay_rate(), _mean_delay())
        .orderBy(desc("delay_rate_pct"), "origin_airport")
    )


def delay_by_hour(flights: DataFrame) -> DataFrame:
    """Return the mean arrival delay and delay rate per scheduled departure hour."""
    return (
        summarize(flights, "dep_hour")
        .select("dep_hour", "total_flights", _mean_delay(), _delay_rate())
        .orderBy("dep_hour")
    )


def delay_by_weekday(flights: DataFrame) -> DataFrame:
    """Return the delay rate per reported weekday, where 1 is Monday."""
    return (
        summarize(flights, "day_of_week")
        .select("day_of_week", "total_flights", _delay_rate())
        .orderBy("day_of_week")
    )


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Return the total delay per cause, rounded to whole minutes, largest first."""
    # Round to six decimals first so floating-point summation error cannot flip a half-minute tie.
    rounded_minutes = F.round(F.round("total_minutes", 6))
    return (
        sum_minutes_by_cause(flights)
        .withColumn("total_minutes", rounded_minutes)
        .orderBy(desc("total_minutes"), "delay_cause")
    )


def worst_routes(
    flights: DataFrame, min_flights: int = 100, count: int = 20
) -> DataFrame:
    """Return the top ``count`` routes by delay rate, among those with at least ``min_flights``."""
    return (
        summarize(flights, "route")
        .filter(col("total_flights") >= min_flights)
        .select("route", "total_flights", _delay_rate(), _mean_delay())
        .orderBy(desc("delay_rate_pct"), "route")
        .limit(count)
    )


def monthly_trend(flights: DataFrame) -> DataFrame:
    """Return the delay rate and mean arrival delay per calendar month."""
    return (
        summarize(flights, "month_start")
        .select("month_start", "total_flights", _delay_rate(), _mean_delay())
        .orderBy("month_start")
    )


def cancellation_by_airline(flights: DataFrame) -> DataFrame:
    """Return the cancellation rate per airline, highest first."""
    rate = rounded_percent(col("cancelled_flights"), col("total_flights"))
    return (
        summarize(flights, "airline")
        .withColumn("cancellation_rate_pct", rate)
        .select(
            "airline", "total_flights", "cancelled_flights", "cancellation_rate_pct"
        )
        .orderBy(desc("cancellation_rate_pct"), "airline")
    )


def monthly_airline_rank(flights: DataFrame) -> DataFrame:
    """Rank airlines by descending delay rate in each month. Equal rounded rates share a rank."""
    rank_window = Window.partitionBy("month_start").orderBy(desc("delay_rate_pct"))
    return (
        summarize(flights, "month_start", "airline")
        .select("month_start", "airline", "total_flights", _delay_rate())
        .withColumn("delay_rank", rank().over(rank_window))
        .orderBy("month_start", "delay_rank", "airline")
    )


def airports_above_average(flights: DataFrame, min_flights: int = 500) -> DataFrame:
    """Return origins with at least ``min_flights`` and a delay rate above the network average.

    Results are sorted by the difference from the average, largest first.
    """
    origins_df = summarize(flights, "origin")
    delayed = col("delayed_flights")
    total = col("total_flights")
    totals = struct(F.sum(delayed).alias("delayed"), F.sum(total).alias("total"))
    network_delayed = col("network.delayed")
    network_total = col("network.total")

    # Cross-multiply to keep the rate difference exact. Use decimals because products of counts
    # can overflow 64 bits.
    def multiply_exact(count: Column, other: Column) -> Column:
        return count.cast("decimal(15, 0)") * other.cast("decimal(15, 0)")

    diff_numerator = multiply_exact(delayed, network_total) - multiply_exact(
        network_delayed, total
    )
    return (
        origins_df.withColumn("network", origins_df.agg(totals).scalar())
        .filter((total >= min_flights) & (diff_numerator > 0))
        .select(
            "origin",
            "total_flights",
            _delay_rate(),
            rounded_percent(network_delayed, network_total).alias("network_avg_pct"),
            rounded_percent(diff_numerator, multiply_exact(total, network_total)).alias(
                "pct_points_above_avg"
            ),
        )
        .orderBy(desc("pct_points_above_avg"), "origin")
    )


def build_standard_reports(flights: DataFrame) -> dict[str, DataFrame]:
    """Build all ten reports, keyed by name, in a single pass over the flights."""
    reports_by_grain: dict[tuple[str, ...], list[Callable[[DataFrame], DataFrame]]] = {
        ("month_start", "airline"): [
            delay_by_airline,
            delay_cause_breakdown,
            monthly_trend,
            cancellation_by_airline,
            monthly_airline_rank,
        ],
        ("origin", "dest"): [delay_by_origin, worst_routes, airports_above_average],
        ("day_of_week", "dep_hour"): [delay_by_hour, delay_by_weekday],
    }
    summaries = summarize_grouping_sets(flights, *reports_by_grain)
    return {
        report.__name__: report(summary)
        for summary, reports in zip(summaries, reports_by_grain.values(), strict=True)
        for report in reports
    }


def _delay_rate() -> Column:
    return rounded_percent(col("delayed_flights"), col("total_flights")).alias(
        "delay_rate_pct"
    )


def _mean_delay() -> Column:
    mean = rounded_ratio(col("sum_arr_delay"), col("measured_flights"))
    return mean.alias("avg_arr_delay_min")
