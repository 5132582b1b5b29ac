-- uses: flight_summaries, cause_minutes
SELECT
    if(grain = 'origin', 'airport', grain) AS section,
    coalesce(airline, origin, route, dep_hour::VARCHAR) AS item,
    total_flights,
    100 * delay_rate AS delay_rate_pct,
    if(grain IN ('hour', 'route'), avg_arr_delay, NULL) AS avg_arr_delay,
    NULL::DOUBLE AS total_minutes
FROM flight_summaries
WHERE total_flights >= MAP {'airline': 1, 'hour': 1, 'origin': 1000, 'route': 100}[grain]
QUALIFY grain IN ('airline', 'hour')
    OR row_number() OVER (PARTITION BY grain ORDER BY delay_rate DESC, item) <= 20
UNION ALL
SELECT 'cause', delay_cause, NULL, NULL, NULL, total_minutes FROM cause_minutes
