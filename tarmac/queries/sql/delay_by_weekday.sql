-- uses: flight_summaries
SELECT day_of_week, total_flights, delay_rate_pct FROM flight_summaries WHERE grain = 'weekday'
