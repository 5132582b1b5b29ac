-- uses: flight_summaries
SELECT airline, total_flights, delay_rate, cancellation_rate, sum_arr_delay, avg_arr_delay
FROM flight_summaries WHERE grain = 'airline'
