-- uses: flights_with_typical_weather
SELECT month, day_of_week, dep_hour, op_unique_carrier, origin, dest, distance,
    precip_in, visibility_mi, wind_speed_mph, is_arrival_delayed::INT AS is_arrival_delayed
FROM flights_with_typical_weather
