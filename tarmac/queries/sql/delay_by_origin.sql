-- uses: flight_summaries
SELECT origin AS origin_airport, total_flights, delay_rate_pct, avg_arr_delay_min
FROM flight_summaries WHERE grain = 'origin'
