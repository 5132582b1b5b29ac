-- uses: flight_summaries
SELECT route, total_flights, delay_rate_pct, avg_arr_delay_min
FROM flight_summaries WHERE grain = 'route' AND total_flights >= 100
ORDER BY delay_rate_pct DESC, route LIMIT 20
