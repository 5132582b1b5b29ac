-- uses: flight_summaries
SELECT airline, total_flights, cancelled_flights, cancellation_rate_pct
FROM flight_summaries WHERE grain = 'airline'
