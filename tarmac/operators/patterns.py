"""Delay analyses: distributions, correlations, hub size comparisons and anomalous days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from tarmac.functions.parsing import finite
from tarmac.operators.summaries import (
    avg_arr_delay,
    cancellation_rate,
    delay_rate,
    build_measure_aggregates,
    summarize,
)
from tarmac.runtime import materialize
from tarmac.schemas import WEATHER_MEASURES

# Bucket boundaries for the arrival delay distribution, in minutes.
DELAY_BUCKET_EDGES = (-15.0, 0.0, 15.0, 30.0, 60.0, 120.0, 180.0)

CORRELATION_COLUMNS = ("dep_delay", "dep_hour", "distance", *WEATHER_MEASURES)

# Minimum share of all departures for each hub size, largest first.
HUB_SHARE_THRESHOLDS = {
    "large": 0.01,
    "medium": 0.0025,
    "small": 0.0005,
    "non_hub": 0.0,
}


def compute_delay_distribution(
    flights: DataFrame, edges: Sequence[float] = DELAY_BUCKET_EDGES
) -> DataFrame:
    """Count flights per airline and arrival delay bucket, excluding null delays.

    ``minutes_from`` is the bucket's lower bound, or null for the first bucket.
    ``share_this_late`` is the cumulative share of this bucket and all higher ones.
    """
    delay = col("arr_delay")
    airline = col("op_unique_carrier").alias("airline")
    bucket = coalesce(
        *(when(delay >= edge, edge) for edge in sorted(edges, reverse=True))
    )
    histogram_df = (
        flights.filter(delay.isNotNull())
        .groupBy(airline, bucket.alias("minutes_from"))
        .agg(count("*").alias("flights"))
    )
    airline_window = Window.partitionBy("airline")
    total_count = F.sum("flights").over(airline_window)
    cumulative_count = F.sum("flights").over(
        airline_window.orderBy(desc("minutes_from"))
    )
    return histogram_df.withColumns(
        {
            "share": col("flights") / total_count,
            "share_this_late": cumulative_count / total_count,
        }
    )


def compute_delay_correlations(
    features: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute each column's Pearson correlation with arrival delay, using flights with both values.

    ``minutes_per_unit`` is the regression slope. Statistics that are undefined because of zero
    variance are null.
    """

    def build_stats(name: str) -> Column:
        pair = finite(col("arr_delay")), finite(col(name).cast("double"))
        sxy, sxx = regr_sxy(*pair), regr_sxx(*pair)
        return struct(
            lit(name).alias("feature"),
            regr_count(*pair).alias("measured_flights"),
            try_divide(sxy, sqrt(sxx * regr_syy(*pair))).alias("correlation"),
            try_divide(sxy, sxx).alias("minutes_per_unit"),
        )

    return features.agg(array(*map(build_stats, columns)).alias("rows")).select(
        inline("rows")
    )


def summarize_delay_by_hub_size(flights: DataFrame) -> DataFrame:
    """Summarize delays and cancellations by hub size, based on each airport's departure share."""
    origins_df = materialize(summarize(flights, "origin"))
    share = col("total_flights") / origins_df.agg(F.sum("total_flights")).scalar()
    hub_size = coalesce(
        *(
            when(col("share") >= min_share, name)
            for name, min_share in HUB_SHARE_THRESHOLDS.items()
        )
    )
    return (
        origins_df.withColumn("share", share)
        .groupBy(hub_size.alias("hub_size"))
        .agg(count("*").alias("airports"), *build_measure_aggregates(origins_df))
        .select(
            "hub_size",
            "airports",
            "total_flights",
            delay_rate(),
            cancellation_rate(),
            avg_arr_delay(),
        )
    )


def detect_disrupted_days(
    flights: DataFrame,
    baseline_days: int = 28,
    min_flights: int = 10,
    z_threshold: int = 3,
) -> DataFrame:
    """Find days on which an origin airport had far more delays than its trailing baseline.

    A day is flagged if its delay count exceeds the expected count by more than ``z_threshold``
    binomial standard deviations. To keep a single late flight from being flagged after a baseline
    with no delays, the baseline rate uses Laplace smoothing (one extra delayed and one extra
    on-time flight) and the standard deviation is floored at one flight. Both the day and its
    baseline need at least ``min_flights``. The window runs over daily aggregates, so hubs do not
    skew its partitions.
    """
    origin_window = Window.partitionBy("origin").orderBy(unix_date("flight_date"))
    baseline_window = origin_window.rangeBetween(-baseline_days, -1)
    total = col("total_flights")
    baseline_rate = col("usual_delay_rate")
    baseline_flights = F.sum(total).over(baseline_window)
    baseline_delays = F.sum("delayed_flights").over(baseline_window)
    daily_df = summarize(flights, "origin", "flight_date").withColumns(
        {
            "baseline_flights": baseline_flights,
            "usual_delay_rate": (baseline_delays + 1) / (baseline_flights + 2),
        }
    )
    excess = col("delayed_flights") - total * baseline_rate
    return daily_df.filter(
        (least(total, "baseline_flights") >= min_flights)
        & (
            excess
            > z_threshold
            * sqrt(greatest(lit(1), total * baseline_rate * (1 - baseline_rate)))
        )
    ).select(
        "origin",
        "flight_date",
        "total_flights",
        "cancelled_flights",
        delay_rate(),
        "usual_delay_rate",
        excess.alias("excess_delays"),
    )
