-- uses: flight_summaries
SELECT month_start, total_flights, delay_rate_pct, avg_arr_delay_min
FROM flight_summaries WHERE grain = 'month'
