"""Exploratory analysis of delays by location, time and weather. Values are unrounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from tarmac.functions.dates import month_start
from tarmac.functions.ratios import percent
from tarmac.operators.dashboard import compute_route_risk
from tarmac.operators.features import DEFAULT_WEATHER, route
from tarmac.operators.summaries import (
    CAUSE_MINUTES_COLUMNS,
    avg_arr_delay,
    delay_rate,
    delay_rate_pct,
    build_measure_aggregates,
    sum_minutes_by_cause,
    summarize,
    summarize_grouping_sets,
)
from tarmac.runtime import union_by_name

# Rank error of 1/5,000 for percentiles; about 0.8% standard error for distinct counts.
PERCENTILE_ACCURACY = 5_000
DISTINCT_SKETCH_BITS = 14


def compute_airline_delay_rates(flights: DataFrame) -> DataFrame:
    """Compute each airline's delay rate, sorted in descending order."""
    rates = _compute_delay_profile(flights, "airline").drop("avg_arr_delay")
    return rates.orderBy(desc("delay_rate_pct"), "airline")


def get_worst_busy_airports(
    flights: DataFrame, min_flights: int = 1000, count: int = 20
) -> DataFrame:
    """Return the origins with the highest delay rate among those with at least ``min_flights``."""
    return _get_top_n_by_delay_rate(flights, "origin", min_flights, count).drop(
        "avg_arr_delay"
    )


def get_worst_busy_routes(
    flights: DataFrame, min_flights: int = 100, count: int = 20
) -> DataFrame:
    """Return the routes with the highest delay rate among those with at least ``min_flights``."""
    return _get_top_n_by_delay_rate(flights, "route", min_flights, count)


def compute_hourly_profile(flights: DataFrame) -> DataFrame:
    """Compute the delay rate and mean arrival delay per scheduled departure hour."""
    return _compute_delay_profile(flights, "dep_hour").orderBy("dep_hour")


def compute_cause_totals(flights: DataFrame) -> DataFrame:
    """Compute total delay minutes per cause, sorted in descending order."""
    return sum_minutes_by_cause(flights).orderBy(desc("total_minutes"), "delay_cause")


def explore_delays(flights: DataFrame) -> DataFrame:
    """Build the five exploratory summaries in one scan, with one row per ``section`` and ``item``."""
    airline_hour_summary, route_summary = summarize_grouping_sets(
        flights, ["airline", "dep_hour"], ["origin", "dest"]
    )
    sections = {
        "airline": compute_airline_delay_rates(airline_hour_summary),
        "airport": get_worst_busy_airports(route_summary),
        "hour": compute_hourly_profile(airline_hour_summary),
        "route": get_worst_busy_routes(route_summary),
        "cause": compute_cause_totals(airline_hour_summary),
    }
    section_dfs = []
    for section, df in sections.items():
        item_col, *metric_cols = df.columns
        label_cols = lit(section).alias("section"), col(item_col).cast("string").alias(
            "item"
        )
        section_dfs.append(df.select(*label_cols, *metric_cols))
    return union_by_name(section_dfs)


def build_delay_cube(flights: DataFrame) -> DataFrame:
    """Build a cube over month, airline, origin and hour; a null dimension means all values."""
    dimensions = ("month_start", "airline", "origin", "dep_hour")
    # The cube expands each input row 16 times, so pre-aggregate to the finest grain first.
    base_summary = summarize(flights, *dimensions)
    count_cols = ("total_flights", "delayed_flights", "cancelled_flights")
    cube = base_summary.cube(*dimensions).agg(*build_measure_aggregates(base_summary))
    return cube.select(
        *dimensions, *count_cols, avg_arr_delay(), *CAUSE_MINUTES_COLUMNS
    )


def summarize_delay_by_weather(features: DataFrame) -> DataFrame:
    """Summarize delays per weather measure and band (``typical``, ``worse`` or ``unknown``).

    Accepts feature rows or a summary that includes the weather measures.
    """

    def weather_band(measure: str) -> Column:
        value = col(measure)
        baseline = DEFAULT_WEATHER[measure]
        is_worse = value < baseline if measure == "visibility_mi" else value > baseline
        return (
            when(value.isNull(), "unknown").when(is_worse, "worse").otherwise("typical")
        )

    weather_cols = list(DEFAULT_WEATHER)
    band_summary = summarize(
        features.withColumns({name: weather_band(name) for name in weather_cols}),
        *weather_cols,
    )
    metric_cols = [name for name in band_summary.columns if name not in weather_cols]
    unpivoted_df = band_summary.unpivot(
        metric_cols, weather_cols, "measure_name", "band"
    )
    return summarize(unpivoted_df, "measure_name", "band").select(
        "measure_name",
        "band",
        "total_flights",
        delay_rate_pct(),
        percent(col("cancelled_flights"), col("total_flights")).alias(
            "cancellation_rate_pct"
        ),
        avg_arr_delay().alias("avg_arr_delay_min"),
        "weather_minutes",
    )


def compare_route_risk_to_history(
    scores: DataFrame, flights: DataFrame, min_flights: int = 100
) -> DataFrame:
    """Compare each model's mean predicted risk per route with the historical delay rate.

    The historical rate is null for routes with fewer than ``min_flights`` flights.
    """
    history = summarize(flights, "route").select(
        "route",
        col("total_flights").alias("history_flights"),
        when(col("total_flights") >= min_flights, delay_rate()).alias(
            "history_delay_rate"
        ),
    )
    route_risk = compute_route_risk(scores, "model_name")
    return route_risk.join(history, "route", "left").select(
        *route_risk.columns,
        coalesce("history_flights", lit(0)).alias("history_flights"),
        "history_delay_rate",
        (col("avg_predicted_risk") - col("history_delay_rate")).alias("risk_gap"),
    )


def estimate_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate each route's p50, p90 and p99 arrival delay using mergeable sketches."""
    quantiles = {"p50_arr_delay": 0.5, "p90_arr_delay": 0.9, "p99_arr_delay": 0.99}
    approx_percentiles = percentile_approx(
        "arr_delay", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    route_stats = (
        flights.filter(col("arr_delay").isNotNull())
        .groupBy(route())
        .agg(
            F.count("*").alias("measured_flights"),
            approx_percentiles.alias("percentiles"),
        )
    )
    percentile_cols = [
        col("percentiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return route_stats.select("route", "measured_flights", *percentile_cols)


def estimate_route_counts(flights: DataFrame) -> DataFrame:
    """Estimate distinct routes and delayed routes per airline and month; a null month means all months."""
    delayed_route = when(col("is_arrival_delayed"), route())
    airline = col("op_unique_carrier").alias("airline")
    monthly_sketches = flights.groupBy(airline, month_start("flight_date")).agg(
        F.count("*").alias("total_flights"),
        hll_sketch_agg(route(), DISTINCT_SKETCH_BITS).alias("routes"),
        hll_sketch_agg(delayed_route, DISTINCT_SKETCH_BITS).alias("delayed_routes"),
    )
    # The all-months rows merge the monthly HyperLogLog sketches instead of rescanning the flights.
    grouping_sets = [["airline", "month_start"], ["airline"]]
    return monthly_sketches.groupingSets(grouping_sets, "airline", "month_start").agg(
        F.sum("total_flights").alias("total_flights"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("routes", "delayed_routes")
        ),
    )


def _compute_delay_profile(flights: DataFrame, dimension: str) -> DataFrame:
    summary = summarize(flights, dimension)
    return summary.select(dimension, "total_flights", delay_rate_pct(), avg_arr_delay())


def _get_top_n_by_delay_rate(
    flights: DataFrame, dimension: str, min_flights: int, count: int
) -> DataFrame:
    eligible_df = _compute_delay_profile(flights, dimension).filter(
        col("total_flights") >= min_flights
    )
    return eligible_df.orderBy(desc("delay_rate_pct"), dimension).limit(count)
