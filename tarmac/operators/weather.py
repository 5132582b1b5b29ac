"""Build hourly airport weather from long-format readings and track missing data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    dayofmonth,
    explode,
    inline,
    last_day,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from tarmac.functions.dates import month_start, month_sequence
from tarmac.functions.ratios import percent
from tarmac.joins import broadcast_if_small
from tarmac.operators.features import DEPARTURE_KEY, prepare_weather_for_join
from tarmac.operators.summaries import summarize
from tarmac.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    WEATHER_KEY,
    WEATHER_MEASURES,
    make_struct,
)

# Maps each measure to the weather service's datatype name.
DATATYPE_BY_MEASURE = {
    "precip_in": "HourlyPrecipitation",
    "visibility_mi": "HourlyVisibility",
    "wind_speed_mph": "HourlyWindSpeed",
}

AIRPORT_MONTH_KEY = ["airport_code", "month_start"]

# A reading prefixed with its position in the downloads. Structs compare field by field, so the
# maximum is the latest record, regardless of aggregation order or grouping.
_POSITIONED_READING_SCHEMA = make_struct(
    page_offset=INT, page_id=LONG, record_no=INT, reading=DOUBLE
)
LATEST_READINGS_SCHEMA = make_struct(
    airport_code=STRING,
    obs_date=DATE,
    obs_hour=INT,
    **dict.fromkeys(WEATHER_MEASURES, _POSITIONED_READING_SCHEMA),
)


def get_latest_readings(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each measure's latest reading and its download position, per airport and hour."""
    positioned_reading = struct(*_POSITIONED_READING_SCHEMA.names)
    station_hours_df = records.groupBy("station_id", "obs_date", "obs_hour").agg(
        *(
            F.max(when(col("datatype") == datatype, positioned_reading)).alias(measure)
            for measure, datatype in DATATYPE_BY_MEASURE.items()
        )
    )
    return station_hours_df.join(stations, "station_id").select(
        LATEST_READINGS_SCHEMA.names
    )


def merge_last_readings(readings: DataFrame) -> DataFrame:
    """Merge :func:`get_latest_readings` results across pages into one row per airport and hour."""
    return readings.groupBy(*WEATHER_KEY).agg(
        *(F.max(m).alias(m) for m in WEATHER_MEASURES)
    )


def extract_reading_values(readings: DataFrame) -> DataFrame:
    """Flatten :func:`get_latest_readings` results into weather rows, dropping the positions."""
    return readings.select(
        *WEATHER_KEY, *(col(m).reading.alias(m) for m in WEATHER_MEASURES)
    )


def hourly_weather(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per airport and hour with each measure's latest reading, even if null."""
    return extract_reading_values(get_latest_readings(records, stations))


def get_new_weather_hours(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming weather rows whose key is not yet stored, replacing NaN with null."""
    nan_to_null = {
        name: nanvl(name, lit(None).cast("double")) for name in WEATHER_MEASURES
    }
    stored_keys_df = broadcast_if_small(stored_df.select(*WEATHER_KEY))
    return incoming_df.join(stored_keys_df, list(WEATHER_KEY), "left_anti").withColumns(
        nan_to_null
    )


def resolve_stations(stations: DataFrame, airports: Sequence[str] | None) -> DataFrame:
    """Filter stations to ``airports``, or return all stations if it is ``None`` or empty."""
    return (
        stations.filter(col("airport_code").isin(list(airports)))
        if airports
        else stations
    )


def split_into_month_windows(ranges_df: DataFrame) -> DataFrame:
    """Split each ``start_date`` to ``end_date`` range into calendar months.

    The first window starts on the first day of its month, and the last ends at ``end_date``.
    """
    months = explode(month_sequence(col("start_date"), col("end_date")))
    return (
        ranges_df.withColumn("month_start", months)
        .withColumn("month_end", least(last_day("month_start"), "end_date"))
        .drop("start_date", "end_date")
    )


def exclude_stored_months(airport_months: DataFrame, weather: DataFrame) -> DataFrame:
    """Return airport-months with no stored weather. A single row marks a month as complete."""
    stored_df = weather.select("airport_code", month_start("obs_date")).distinct()
    return airport_months.join(stored_df, AIRPORT_MONTH_KEY, "left_anti").select(
        airport_months.columns
    )


def get_pending_months(
    stations: DataFrame, weather: DataFrame, start: date, end: date
) -> DataFrame:
    """Return these stations' airport-months from ``start`` to ``end`` with no stored weather."""
    ranges_df = stations.withColumns({"start_date": lit(start), "end_date": lit(end)})
    return exclude_stored_months(split_into_month_windows(ranges_df), weather)


def get_pending_downloads(
    requests: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the station-months that still need to be fetched for each backfill request."""
    return exclude_stored_months(
        split_into_month_windows(join_requested_stations(requests, stations)), weather
    )


def join_requested_stations(
    requests: DataFrame, stations: DataFrame, num_shards: int = 64
) -> DataFrame:
    """Join each request to its requested stations, skipping unknown airport codes.

    A request without an airport list matches every station. It is replicated to each hash shard
    of the stations, which distributes the cross join without broadcasting either side.
    """
    has_airports = coalesce(array_size("airports"), lit(0)) > 0
    listed_df = (
        requests.filter(has_airports)
        .withColumn("airport_code", explode(array_distinct("airports")))
        .join(stations, "airport_code")
    )
    all_stations_df = (
        requests.filter(~has_airports)
        .withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
        .join(
            stations.withColumn("shard", pmod(F.hash("airport_code"), lit(num_shards))),
            "shard",
        )
    )
    columns = ["request_id", "airport_code", "station_id", "start_date", "end_date"]
    return listed_df.select(columns).unionByName(all_stations_df.select(columns))


def find_incomplete_downloads(progress_df: DataFrame) -> DataFrame:
    """Find station-months with fewer records than expected, or unreadable pages and no count.

    If a page was fetched several times, only its largest response counts toward received records.
    """
    offsets_df = progress_df.groupBy("station_id", "month_start", "page_offset").agg(
        count("*").alias("pages"),
        count_if(~col("is_readable")).alias("unreadable_pages"),
        F.max("announced_records").alias("expected_records"),
        F.max("records").alias("received_records"),
    )
    monthly_df = offsets_df.groupBy("station_id", "month_start").agg(
        F.sum("pages").alias("pages"),
        F.sum("unreadable_pages").alias("unreadable_pages"),
        F.max("expected_records").alias("expected_records"),
        F.sum("received_records").alias("received_records"),
    )
    is_incomplete = col("received_records") < col("expected_records")
    return monthly_df.filter(coalesce(is_incomplete, col("unreadable_pages") > 0))


def summarize_departure_hours(clean_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarize flights per origin and hour, adding that hour's weather and ``has_weather``.

    Aggregating first leaves one row per join key on both sides, so busy hours cause no skew.
    """
    hourly_df = summarize(clean_df, *DEPARTURE_KEY)
    observations_df = broadcast_if_small(prepare_weather_for_join(weather))
    return hourly_df.join(observations_df, list(DEPARTURE_KEY), "left").fillna(
        {"has_weather": False}
    )


def compute_weather_coverage(
    clean_df: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the weather match rate, stored hours and station availability by origin and month."""
    origin = col("airport_code").alias("origin")
    matched_flights = when(col("has_weather"), col("total_flights")).otherwise(0)
    flight_counts_df = (
        summarize_departure_hours(clean_df, weather)
        .groupBy("origin", month_start("flight_date"))
        .agg(
            F.sum("total_flights").alias("total_flights"),
            F.sum(matched_flights).alias("matched"),
        )
    )
    hour_counts_df = weather.groupBy(origin, month_start("obs_date")).agg(
        count("*").alias("hours")
    )
    return (
        flight_counts_df.join(hour_counts_df, ["origin", "month_start"], "left")
        .join(stations.select(origin, "station_id"), "origin", "left")
        .select(
            "origin",
            "month_start",
            "total_flights",
            col("matched").alias("matched_flights"),
            percent(col("matched"), col("total_flights")).alias("coverage_pct"),
            coalesce("hours", lit(0)).alias("stored_hours"),
            col("station_id").isNotNull().alias("has_station"),
        )
    )


def find_weather_gaps(weather: DataFrame) -> DataFrame:
    """Find ranges of missing hours in airport-months that have stored weather.

    The backfill treats these months as complete, so the gaps can only be filled by inserting new
    weather. Gaps include the hours before the month's first stored hour and after its last.
    """
    hour_of_month = (dayofmonth("obs_date") - 1) * 24 + col("obs_hour")
    monthly_df = weather.groupBy("airport_code", month_start("obs_date")).agg(
        sort_array(collect_set(hour_of_month)).alias("hours")
    )
    intervals = zip_with(
        array_prepend("hours", -1),
        array_append("hours", dayofmonth(last_day("month_start")) * 24),
        lambda prev_hour, next_hour: struct(
            (prev_hour + 1).alias("opens"), next_hour.alias("closes")
        ),
    )
    gap_start = col("opens")
    gap_end = col("closes")
    gaps_df = monthly_df.select(*AIRPORT_MONTH_KEY, inline(intervals)).filter(
        gap_start < gap_end
    )
    return gaps_df.select(
        "airport_code",
        date_add("month_start", (gap_start / 24).cast("int")).alias(
            "first_missing_date"
        ),
        (gap_start % 24).alias("first_missing_hour"),
        (gap_end - gap_start).alias("missing_hours"),
    )


def find_revised_readings(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find stored measures with a different non-null incoming value. Loads never apply these."""
    comparisons = [
        struct(
            lit(measure).alias("measure_name"),
            col(f"stored.{measure}").alias("stored_value"),
            col(f"incoming.{measure}").alias("revised_value"),
        )
        for measure in WEATHER_MEASURES
    ]
    revised_value = col("revised_value")
    return (
        incoming_df.alias("incoming")
        .join(broadcast_if_small(stored_df).alias("stored"), list(WEATHER_KEY))
        .select(*WEATHER_KEY, inline(array(*comparisons)))
        .filter(
            revised_value.isNotNull() & ~revised_value.eqNullSafe(col("stored_value"))
        )
    )
