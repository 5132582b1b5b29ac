-- uses: flight_summaries
SELECT dep_hour, total_flights, 100 * delay_rate AS delay_rate_pct, avg_arr_delay
FROM flight_summaries WHERE grain = 'hour'
