-- uses: flight_summaries
SELECT sheet, airport_code AS airport, total_flights, delay_rate,
    row_number() OVER (PARTITION BY sheet ORDER BY delay_rate DESC, airport_code)::INT AS delay_rank
FROM flight_summaries
JOIN dashboard_airports ON sheet = grain AND airport_code = coalesce(origin, dest)
WHERE total_flights >= 100
QUALIFY delay_rank <= 20
