-- uses: flight_summaries
SELECT total_flights, delay_rate, cancellation_rate, avg_arr_delay
FROM flight_summaries WHERE grain = ''
