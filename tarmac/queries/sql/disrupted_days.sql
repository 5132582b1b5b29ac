-- uses: stream_daily_origin_delays
SELECT today.origin, today.flight_date, today.total_flights, today.cancelled_flights,
    today.delayed_flights / today.total_flights AS delay_rate,
    (sum(earlier.delayed_flights) + 1) / (sum(earlier.total_flights) + 2) AS usual_delay_rate,
    today.delayed_flights - today.total_flights * usual_delay_rate AS excess_delays
FROM stream_daily_origin_delays AS today
JOIN stream_daily_origin_delays AS earlier
    ON earlier.origin = today.origin AND today.flight_date - earlier.flight_date BETWEEN 1 AND 28
GROUP BY today.origin, today.flight_date, today.total_flights, today.cancelled_flights,
    today.delayed_flights
HAVING least(today.total_flights, sum(earlier.total_flights)) >= 10
    AND excess_delays
        > 3 * sqrt(greatest(1, today.total_flights * usual_delay_rate * (1 - usual_delay_rate)))
