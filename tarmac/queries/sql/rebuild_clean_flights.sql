-- uses: filter_valid_flights
SELECT
    fl_date AS flight_date, year, month, day_of_month, day_of_week, op_unique_carrier, origin, dest,
    crs_dep_time, ifnull(crs_dep_time // 100, 0) AS dep_hour, dep_time, dep_delay,
    crs_arr_time, ifnull(crs_arr_time // 100, 0) AS arr_hour, arr_time, arr_delay,
    (cancelled = 1) IS TRUE AS cancelled, cancellation_code, air_time, distance,
    ifnull(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay$'), 0) AS "\0",
    (arr_delay >= 15) IS TRUE AS is_arrival_delayed,
    (dep_delay >= 15) IS TRUE AS is_departure_delayed
FROM filter_valid_flights
