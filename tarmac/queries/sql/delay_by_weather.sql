-- uses: rebuild_flight_features
SELECT measure_name,
    CASE is_worse WHEN true THEN 'worse' WHEN false THEN 'typical' ELSE 'unknown' END AS band,
    count(*) AS total_flights,
    100 * avg(is_arrival_delayed::INT) AS delay_rate_pct,
    100 * avg(cancelled::INT) AS cancellation_rate_pct,
    avg(arr_delay) AS avg_arr_delay_min,
    sum(weather_delay) AS weather_minutes
FROM (
    SELECT *,
        unnest(['precip_in', 'visibility_mi', 'wind_speed_mph']) AS measure_name,
        unnest([precip_in > 0, visibility_mi < 10, wind_speed_mph > 8]) AS is_worse
    FROM rebuild_flight_features
)
GROUP BY ALL
