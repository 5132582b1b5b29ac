-- uses: flight_summaries
SELECT origin, total_flights, delay_rate_pct, network_avg_pct,
    (20000 * excess + pairs) // (2 * pairs) / 100 AS pct_points_above_avg
FROM (
    SELECT airport.*, network.delay_rate_pct AS network_avg_pct,
        airport.delayed_flights::HUGEINT * network.total_flights
            - network.delayed_flights::HUGEINT * airport.total_flights AS excess,
        airport.total_flights::HUGEINT * network.total_flights AS pairs
    FROM flight_summaries AS airport
    JOIN flight_summaries AS network ON airport.grain = 'origin' AND network.grain = ''
)
WHERE total_flights >= 500 AND excess > 0
