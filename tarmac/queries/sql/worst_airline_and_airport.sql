-- uses: flight_summaries
SELECT if(grain = 'origin', 'airport', grain) AS kind, coalesce(airline, origin) AS code,
    total_flights, delay_rate
FROM flight_summaries
WHERE grain = 'airline' OR (grain = 'origin' AND total_flights >= 10)
QUALIFY row_number() OVER (PARTITION BY grain ORDER BY delay_rate DESC, code) = 1
