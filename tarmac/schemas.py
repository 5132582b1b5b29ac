"""Explicit schemas for all tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_struct(**columns: DataType) -> StructType:
    """Build a ``StructType`` of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The causes to which airlines attribute delay minutes; "nas" is air traffic control.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COLUMNS = tuple(f"{cause}_delay" for cause in DELAY_CAUSES)

WEATHER_KEY = ("airport_code", "obs_date", "obs_hour")
WEATHER_MEASURES = ("precip_in", "visibility_mi", "wind_speed_mph")

# Times are local HHMM integers; "crs_" columns hold scheduled times. Delays are in minutes.
FLIGHTS_RAW = make_struct(
    year=INT,
    month=INT,
    day_of_month=INT,
    day_of_week=INT,
    fl_date=DATE,
    op_unique_carrier=STRING,
    origin=STRING,
    dest=STRING,
    crs_dep_time=INT,
    dep_time=INT,
    dep_delay=DOUBLE,
    crs_arr_time=INT,
    arr_time=INT,
    arr_delay=DOUBLE,
    cancelled=DOUBLE,
    cancellation_code=STRING,
    diverted=DOUBLE,
    air_time=DOUBLE,
    distance=DOUBLE,
    **dict.fromkeys(CAUSE_COLUMNS, DOUBLE),
)

FLIGHTS_RAW_BY_FILE = StructType([StructField("file_name", STRING), *FLIGHTS_RAW])

FLIGHTS_REJECTED = StructType([*FLIGHTS_RAW, StructField("reasons", STRING)])

FLIGHTS_CLEAN = make_struct(
    flight_date=DATE,
    year=INT,
    month=INT,
    day_of_month=INT,
    day_of_week=INT,
    op_unique_carrier=STRING,
    origin=STRING,
    dest=STRING,
    crs_dep_time=INT,
    dep_hour=INT,
    dep_time=INT,
    dep_delay=DOUBLE,
    crs_arr_time=INT,
    arr_hour=INT,
    arr_time=INT,
    arr_delay=DOUBLE,
    cancelled=BOOLEAN,
    cancellation_code=STRING,
    air_time=DOUBLE,
    distance=DOUBLE,
    **dict.fromkeys(CAUSE_COLUMNS, DOUBLE),
    is_arrival_delayed=BOOLEAN,
    is_departure_delayed=BOOLEAN,
)

AIRPORT_WEATHER = make_struct(
    airport_code=STRING,
    obs_date=DATE,
    obs_hour=INT,
    **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
)

FLIGHT_FEATURES = make_struct(
    flight_date=DATE,
    month=INT,
    day_of_week=INT,
    dep_hour=INT,
    op_unique_carrier=STRING,
    origin=STRING,
    dest=STRING,
    distance=DOUBLE,
    cancelled=BOOLEAN,
    dep_delay=DOUBLE,
    arr_delay=DOUBLE,
    is_arrival_delayed=BOOLEAN,
    **dict.fromkeys(CAUSE_COLUMNS, DOUBLE),
    route=STRING,
    **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
)

DELAY_PREDICTIONS = make_struct(
    flight_date=DATE,
    op_unique_carrier=STRING,
    origin=STRING,
    dest=STRING,
    route=STRING,
    month=INT,
    day_of_week=INT,
    dep_hour=INT,
    distance=DOUBLE,
    actual_is_delayed=BOOLEAN,
    predicted_is_delayed=BOOLEAN,
    predicted_delay_probability=DOUBLE,
)

FLIGHT_SCORES = make_struct(
    model_name=STRING,
    flight_date=DATE,
    op_unique_carrier=STRING,
    origin=STRING,
    dest=STRING,
    route=STRING,
    month=INT,
    day_of_week=INT,
    dep_hour=INT,
    distance=DOUBLE,
    actual_is_delayed=BOOLEAN,
    predicted_delay_probability=DOUBLE,
)

FLIGHT_CSV_LINES = make_struct(file_name=STRING, line_no=LONG, line_text=STRING)

WEATHER_STATIONS = make_struct(airport_code=STRING, station_id=STRING)

WEATHER_PAGES = make_struct(
    page_id=LONG,
    station_id=STRING,
    month_start=DATE,
    page_offset=INT,
    fetched_at=TIMESTAMP,
    response_body=STRING,
)

WEATHER_REQUESTS = make_struct(
    request_id=LONG,
    start_date=DATE,
    end_date=DATE,
    airports=ArrayType(STRING),
)

METRIC_REPORTS = make_struct(run_id=LONG, finished_at=TIMESTAMP, report_json=STRING)

DASHBOARD_AIRPORTS = make_struct(airport_code=STRING, sheet=STRING)

FLIGHT_LEGS = make_struct(
    leg_id=LONG,
    tail_number=STRING,
    op_unique_carrier=STRING,
    origin=STRING,
    dest=STRING,
    fl_date=DATE,
    crs_dep_time=INT,
    crs_arr_time=INT,
    crs_elapsed_time=INT,
    dep_delay=DOUBLE,
    arr_delay=DOUBLE,
    cancelled=DOUBLE,
    diverted=DOUBLE,
    distance=DOUBLE,
    late_aircraft_delay=DOUBLE,
)

AIRPORTS = make_struct(airport_code=STRING, time_zone=STRING)
