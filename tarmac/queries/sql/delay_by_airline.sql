-- uses: flight_summaries
SELECT airline, total_flights, delayed_flights, delay_rate_pct
FROM flight_summaries WHERE grain = 'airline'
