-- uses: flight_summaries
SELECT dep_hour, total_flights, avg_arr_delay_min, delay_rate_pct
FROM flight_summaries WHERE grain = 'hour'
