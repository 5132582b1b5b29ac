"""Per-aircraft delay history and cascades, derived from flight legs with tail numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    first,
    floor,
    hour,
    lag,
    least,
    lit,
    month,
    posexplode,
    row_number,
    struct,
    timestamp_add,
    trim,
    try_add,
    try_make_timestamp,
    unix_seconds,
    upper,
    when,
    year,
)

from tarmac.functions.dates import minute_of_day
from tarmac.joins import look_up
from tarmac.operators.cleaning import DELAY_THRESHOLD_MINUTES
from tarmac.runtime import get_shuffle_partitions

HISTORY_HOURS = 168
HISTORY_DETAIL_COLUMNS = ("crs_elapsed_time", "dep_delay", "arr_delay", "diverted")
MAX_HOURS_BETWEEN_LEGS = 24


def get_flown_legs(
    legs: DataFrame, airports: DataFrame, needed: Sequence[str] | None = None
) -> DataFrame:
    """The legs that a known aircraft flew, with their ``scheduled_departure`` as an instant.

    Tail numbers and airport codes are trimmed and upper-cased. A leg needs a tail number, a date, a
    real clock time and an origin with a known time zone. Of the legs that share an aircraft and a
    departure, the one loaded last corrects the others; it counts unless it was cancelled.

    If the ``needed`` details of a leg are named, others may be left out instead of being shuffled.
    """
    time_zones = airports.filter(
        col("time_zone").isin(_get_valid_timezones(airports))
    ).select(col("airport_code").alias("origin"), "time_zone")
    code_cols = ("tail_number", "origin", "dest")
    normalized_df = legs.withColumns({name: upper(trim(name)) for name in code_cols})
    dep_minute = minute_of_day(col("crs_dep_time"))
    local_ts = timestamp_add("MINUTE", dep_minute, col("fl_date").cast("timestamp_ntz"))
    ts_parts = (
        extract(local_ts) for extract in (year, month, dayofmonth, hour, F.minute)
    )
    timestamped_df = look_up(
        normalized_df.filter(col("tail_number") != ""), time_zones, ["origin"]
    ).withColumn(
        "scheduled_departure", try_make_timestamp(*ts_parts, lit(0), col("time_zone"))
    )

    detail_cols = [
        name for name in legs.columns if name not in ("leg_id", "tail_number")
    ]
    # The detail columns break ties on leg_id in order, so only trailing ones can be pruned.
    while needed is not None and detail_cols[-1] not in (*needed, "cancelled"):
        detail_cols.pop()
    return (
        timestamped_df.filter(col("scheduled_departure").isNotNull())
        .groupBy("tail_number", "scheduled_departure")
        .agg(F.max(struct("leg_id", *detail_cols)).alias("latest"))
        .select("tail_number", "scheduled_departure", "latest.*")
        .filter(~col("cancelled").eqNullSafe(1))
    )


def with_delay_history(flown_legs: DataFrame, hours: int = HISTORY_HOURS) -> DataFrame:
    """Add each leg's aircraft arrival statistics for the ``hours`` up to its scheduled departure.

    The columns are point-in-time correct, so they can be used as features without target leakage.
    ``inbound_outstanding`` flags that an earlier leg had not yet landed. An aircraft has at most
    one leg per minute, so the window size is bounded even for skewed tail numbers.
    """
    dep_minute = floor(unix_seconds("scheduled_departure") / 60)
    duration = floor(col("crs_elapsed_time") + col("arr_delay"))
    has_arrived = (coalesce("diverted", lit(0)) == 0) & (duration > 0)
    # Shuffle each leg once, then explode it into departure and landing events. The partition count
    # is explicit because Spark would coalesce these small rows into tasks with far more events to sort.
    partitioned_df = flown_legs.select(
        "leg_id",
        "tail_number",
        "scheduled_departure",
        "arr_delay",
        when(has_arrived, duration).alias("duration"),
        (col("dep_delay") >= DELAY_THRESHOLD_MINUTES)
        .eqNullSafe(True)
        .alias("is_departure_delayed"),
    ).repartition(get_shuffle_partitions(flown_legs.sparkSession), "tail_number")
    events = (
        partitioned_df.withColumn("lands", try_add(dep_minute, "duration"))
        .select(
            "*", posexplode(array(dep_minute, "lands")).alias("is_landing", "minute")
        )
        .filter(col("minute").isNotNull())
    )

    aircraft_window = Window.partitionBy("tail_number").orderBy("minute")
    lookback_window = aircraft_window.rangeBetween(1 - 60 * hours, 0)
    preceding_window = aircraft_window.rangeBetween(Window.unboundedPreceding, -1)
    is_landing = col("is_landing") == 1
    minute = col("minute")
    landing_delay = when(is_landing, col("arr_delay"))
    last_landing = F.max(
        when(is_landing, struct("minute", -col("leg_id"), "arr_delay"))
    ).over(lookback_window)
    inbound_landing_minute = F.max(when(~is_landing, col("lands"))).over(
        preceding_window
    )
    history = events.select(
        "is_landing",
        "leg_id",
        "tail_number",
        "scheduled_departure",
        count(landing_delay).over(lookback_window).alias("recent_arrivals"),
        count_if(landing_delay >= DELAY_THRESHOLD_MINUTES)
        .over(lookback_window)
        .alias("recent_late_arrivals"),
        avg(landing_delay).over(lookback_window).alias("recent_avg_arr_delay"),
        last_landing["arr_delay"].alias("last_arr_delay"),
        (minute - last_landing["minute"]).alias("minutes_since_landing"),
        (inbound_landing_minute > minute).eqNullSafe(True).alias("inbound_outstanding"),
        "is_departure_delayed",
    )
    return history.filter(~is_landing).drop("is_landing")


def trace_aircraft_cascades(flown_legs: DataFrame) -> DataFrame:
    """Return one row per leg of each aircraft's delay cascades; ``leg`` 0 is the root flight.

    A leg continues a cascade if it reports a late-aircraft delay and the aircraft's previous leg
    arrived late at the same airport and was scheduled within a day of it. Inherited minutes are
    capped at the previous leg's arrival delay.
    """
    aircraft_window = Window.partitionBy("tail_number").orderBy("scheduled_departure")
    dep_seconds = unix_seconds("scheduled_departure").alias("due")
    inbound = lag(struct(dep_seconds, "dest", "arr_delay", "diverted")).over(
        aircraft_window
    )
    continues_chain = (
        (col("late_aircraft_delay") > 0)
        & (inbound["arr_delay"] > 0)
        & (coalesce(inbound["diverted"], lit(0)) == 0)
        & (inbound["dest"] == col("origin"))
        & (dep_seconds - inbound["due"] <= 3600 * MAX_HOURS_BETWEEN_LEGS)
    )
    inherited_minutes = when(
        continues_chain, least("late_aircraft_delay", inbound["arr_delay"])
    )
    chained_df = flown_legs.withColumn(
        "inherited_minutes", inherited_minutes
    ).withColumn(
        "chain", count_if(col("inherited_minutes").isNull()).over(aircraft_window)
    )
    chain_window = Window.partitionBy("tail_number", "chain")
    ordered_chain_window = chain_window.orderBy("scheduled_departure")
    return chained_df.select(
        first("leg_id").over(ordered_chain_window).alias("cascade_id"),
        (row_number().over(ordered_chain_window) - 1).alias("leg"),
        "leg_id",
        "tail_number",
        "scheduled_departure",
        "origin",
        "dest",
        "arr_delay",
        "inherited_minutes",
        F.sum("inherited_minutes").over(chain_window).alias("knock_on_minutes"),
    ).filter(col("knock_on_minutes").isNotNull())


def _get_valid_timezones(df: DataFrame) -> list[str]:
    """Return the time zone IDs known to the JVM; Spark raises an error on any other name."""
    java = df.sparkSession._jvm.java
    return java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(",")
