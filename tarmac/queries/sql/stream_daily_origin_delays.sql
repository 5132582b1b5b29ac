-- uses: rebuild_clean_flights
SELECT flight_date, origin,
    count(*) AS total_flights,
    count(*) FILTER (is_arrival_delayed) AS delayed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    100 * delayed_flights / total_flights AS delay_rate_pct,
    avg(arr_delay) AS avg_arr_delay_min
FROM rebuild_clean_flights
GROUP BY flight_date, origin
