-- uses: flights_with_typical_weather
SELECT flight_date, op_unique_carrier, origin, dest, route, month, day_of_week, dep_hour, distance,
    precip_in, visibility_mi, wind_speed_mph, is_arrival_delayed
FROM flights_with_typical_weather
ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13
LIMIT 200000
