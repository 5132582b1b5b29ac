-- uses: reported_flights
SELECT origin, month_start,
    count(*) AS total_flights,
    count(airport_code) AS matched_flights,
    100 * matched_flights / total_flights AS coverage_pct,
    (
        SELECT count(*) FROM airport_weather AS stored
        WHERE stored.airport_code = origin AND last_day(stored.obs_date) = last_day(month_start)
    ) AS stored_hours,
    origin IN (SELECT airport_code FROM weather_stations) AS has_station
FROM reported_flights
LEFT JOIN airport_weather
    ON origin = airport_code AND flight_date = obs_date AND dep_hour = obs_hour
GROUP BY origin, month_start
