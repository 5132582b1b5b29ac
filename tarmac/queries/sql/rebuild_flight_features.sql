-- uses: rebuild_clean_flights
SELECT
    flight_date, month, day_of_week, dep_hour, op_unique_carrier, origin, dest, distance,
    cancelled, dep_delay, arr_delay, is_arrival_delayed,
    carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
    concat(origin, '-', dest) AS route, precip_in, visibility_mi, wind_speed_mph
FROM rebuild_clean_flights
LEFT JOIN airport_weather
    ON origin = airport_code AND flight_date = obs_date AND dep_hour = obs_hour
