"""Late-aircraft cascades: chains of flights through which a delay propagates within a day.

Flight records have no tail number, so aircraft rotations must be inferred. A departure that reports
a late-aircraft delay is matched to the most recent unmatched late arrival of the same airline at
that airport. A match is discarded if it is inconsistent with the schedule, or if the reported delay
exceeds the inbound arrival delay. An aircraft flies one leg at a time, so the matches form linear
chains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    lag,
    lit,
    rint,
    row_number,
    struct,
    try_divide,
    when,
)

from tarmac.functions.dates import minute_of_day
from tarmac.runtime import materialize

MIN_TURNAROUND_MINUTES = 15
MAX_TURNAROUND_MINUTES = 180

# A westbound flight can land at an earlier local time than it departed; a larger gap means overnight.
_MAX_CLOCK_GAIN_MINUTES = 120
_MINUTES_PER_DAY = 24 * 60
_AIRLINE_DAY_KEY = ["flight_date", "airline"]


def trace_cascades(
    clean_df: DataFrame,
    min_turnaround: int = MIN_TURNAROUND_MINUTES,
    max_turnaround: int = MAX_TURNAROUND_MINUTES,
) -> DataFrame:
    """Return one row per flight in each cascade; ``leg`` 0 is the root and later legs inherit its delay.

    ``cascade`` identifies the root flight by route and scheduled time. ``downstream_flights`` and
    ``knock_on_minutes`` are totals for the whole cascade. Duplicate flights are counted once.
    """
    flights = materialize(_get_late_flights(clean_df))
    links = materialize(_match_turnarounds(flights, min_turnaround, max_turnaround))
    downstream_legs = _resolve_chain_roots(links)
    root_legs = downstream_legs.filter(col("leg") == 1).select(
        *_AIRLINE_DAY_KEY,
        col("earlier").alias("flight"),
        "earlier",
        lit(0).alias("leg"),
    )
    cascade_legs = downstream_legs.unionByName(root_legs, allowMissingColumns=True)

    cascade_window = Window.partitionBy(*_AIRLINE_DAY_KEY, "earlier")
    inherited_minutes = when(col("leg") > 0, col("late_aircraft_delay"))
    cascade_name = format_string(
        "%s-%s %04d", "earlier.origin", "earlier.dest", "earlier.crs_dep_time"
    )
    return cascade_legs.join(flights, [*_AIRLINE_DAY_KEY, "flight"]).select(
        *_AIRLINE_DAY_KEY,
        cascade_name.alias("cascade"),
        "leg",
        "flight.origin",
        "flight.dest",
        "flight.crs_dep_time",
        "turnaround_minutes",
        "dep_delay",
        "arr_delay",
        "late_aircraft_delay",
        F.max("leg").over(cascade_window).alias("downstream_flights"),
        F.sum(inherited_minutes).over(cascade_window).alias("knock_on_minutes"),
    )


def summarize_cascades_by_airline(
    cascades: DataFrame, clean_df: DataFrame
) -> DataFrame:
    """Summarize each airline's cascade lengths and knock-on minutes per minute of root delay.

    ``unlinked_flights`` counts the flights in ``clean_df`` that report a late-aircraft delay but
    have no matched inbound leg, which shows how much knock-on delay these metrics miss.
    """

    def root_leg_value(name: str) -> Column:
        return when(col("leg") == 0, col(name))

    total_knock_on = F.sum(root_leg_value("knock_on_minutes"))
    cascade_stats = cascades.groupBy("airline").agg(
        count(root_leg_value("leg")).alias("cascades"),
        avg(root_leg_value("downstream_flights")).alias("avg_downstream_flights"),
        F.max("downstream_flights").alias("max_downstream_flights"),
        total_knock_on.alias("knock_on_minutes"),
        try_divide(total_knock_on, F.sum(root_leg_value("arr_delay"))).alias(
            "knock_on_ratio"
        ),
        count_if(col("leg") > 0).alias("linked_flights"),
    )
    flight_key = struct("flight_date", "crs_dep_time", "origin", "dest")
    late_aircraft_counts = (
        clean_df.filter(~col("cancelled") & (col("late_aircraft_delay") > 0))
        .groupBy(col("op_unique_carrier").alias("airline"))
        .agg(count_distinct(flight_key).alias("blaming"))
    )
    joined_df = cascade_stats.join(late_aircraft_counts, "airline", "right").fillna(
        0, ["cascades", "linked_flights"]
    )
    unlinked_count = col("blaming") - col("linked_flights")
    return joined_df.withColumn("unlinked_flights", unlinked_count).drop("blaming")


def _get_late_flights(clean_df: DataFrame) -> DataFrame:
    """Return deduplicated flights that can propagate or inherit a delay.

    Scheduled times are in minutes since midnight of the flight date.
    """
    dep_minute = minute_of_day(col("crs_dep_time"))
    arr_minute = minute_of_day(col("crs_arr_time"))
    day_offset = (arr_minute < dep_minute - _MAX_CLOCK_GAIN_MINUTES).cast("int")
    late_flights = clean_df.filter(
        ~col("cancelled")
        & (col("is_arrival_delayed") | (col("late_aircraft_delay") > 0))
        & dep_minute.isNotNull()
    )
    flight_key = struct("crs_dep_time", "origin", "dest").alias("flight")
    return late_flights.groupBy(
        "flight_date", col("op_unique_carrier").alias("airline"), flight_key
    ).agg(
        F.max(dep_minute).alias("due_out"),
        F.max(arr_minute + day_offset * _MINUTES_PER_DAY).alias("due_in"),
        *(
            F.max(name).alias(name)
            for name in (
                "dep_delay",
                "arr_delay",
                "late_aircraft_delay",
                "is_arrival_delayed",
            )
        ),
    )


def _match_turnarounds(
    flights: DataFrame, min_turnaround: int, max_turnaround: int
) -> DataFrame:
    """Match each departure with a late-aircraft delay to its inbound flight, stored in ``earlier``.

    Late aircraft on the ground are modelled as a LIFO stack: an arrival pushes and a departure
    pops. A departure therefore matches the previous event at the same stack depth, which pairs
    all flights without enumerating candidate pairs.
    """
    events = _with_stack_depth(_build_turnaround_events(flights, min_turnaround))
    depth_window = Window.partitionBy(*_AIRLINE_DAY_KEY, "airport", "height").orderBy(
        "minute", desc("change")
    )
    paired_df = events.withColumn(
        "inbound", lag(struct("flight", "minute", "due", "lateness")).over(depth_window)
    )
    turnaround_minutes = col("minute") - col("inbound.minute") + min_turnaround
    return paired_df.filter(
        (col("change") < 0)
        & (turnaround_minutes <= max_turnaround)
        & (col("inbound.due") <= col("due"))
        & (col("inbound.lateness") >= col("lateness"))
        & (col("inbound.flight.crs_dep_time") < col("flight.crs_dep_time"))
    ).select(
        *_AIRLINE_DAY_KEY,
        "flight",
        col("inbound.flight").alias("earlier"),
        turnaround_minutes.cast("int").alias("turnaround_minutes"),
    )


def _build_turnaround_events(flights: DataFrame, min_turnaround: int) -> DataFrame:
    """Build events for late aircraft becoming ready (``change`` 1) and departures needing one (-1)."""
    ready_events = flights.filter("is_arrival_delayed").withColumns(
        {
            "airport": col("flight.dest"),
            "due": col("due_in"),
            "minute": rint(col("due_in") + col("arr_delay")) + min_turnaround,
            "lateness": col("arr_delay"),
            "change": lit(1),
        }
    )
    departure_events = flights.filter(col("late_aircraft_delay") > 0).withColumns(
        {
            "airport": col("flight.origin"),
            "due": col("due_out"),
            "minute": rint(col("due_out") + col("dep_delay")),
            "lateness": col("late_aircraft_delay"),
            "change": lit(-1),
        }
    )
    columns = [
        *_AIRLINE_DAY_KEY,
        "airport",
        "minute",
        "change",
        "flight",
        "due",
        "lateness",
    ]
    return (
        ready_events.unionByName(departure_events)
        .select(columns)
        .dropna(subset="minute")
    )


def _with_stack_depth(events: DataFrame) -> DataFrame:
    """Add each event's stack depth as ``height``.

    The running total is computed over per-minute counts to keep window partitions small at hubs.
    """
    minute_key = [*_AIRLINE_DAY_KEY, "airport", "minute", "change"]
    running_window = Window.partitionBy(*_AIRLINE_DAY_KEY, "airport").orderBy(
        "minute", desc("change")
    )
    running_totals = (
        events.groupBy(minute_key)
        .agg(F.sum("change").alias("net"))
        .withColumn("before", F.sum("net").over(running_window) - col("net"))
    )
    row_num = row_number().over(Window.partitionBy(minute_key).orderBy("flight"))
    depth = col("before") + when(col("change") > 0, row_num).otherwise(1 - row_num)
    return events.join(running_totals, minute_key).withColumn("height", depth)


def _resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``earlier`` to the root of its chain, counting the hops in ``leg``.

    Uses pointer jumping, so each iteration doubles the distance covered. Scheduled times increase
    along a chain, so there are no cycles, and even one flight per minute takes only 12 iterations.
    """
    resolved_df = links.withColumns({"leg": lit(1), "moved": lit(True)})
    while not resolved_df.filter("moved").isEmpty():
        ancestors = resolved_df.select(
            *_AIRLINE_DAY_KEY,
            col("flight").alias("earlier"),
            col("earlier").alias("still_earlier"),
            col("leg").alias("more_legs"),
        )
        updates = {
            "earlier": coalesce("still_earlier", "earlier"),
            "leg": col("leg") + coalesce("more_legs", lit(0)),
            "moved": col("more_legs").isNotNull(),
        }
        updated_df = resolved_df.join(
            ancestors, [*_AIRLINE_DAY_KEY, "earlier"], "left"
        ).withColumns(updates)
        resolved_df = materialize(updated_df.select(resolved_df.columns))
    return resolved_df.drop("moved")
