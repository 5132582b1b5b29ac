-- uses: resolve_stations
SELECT request_id, airport_code, station_id, month_start,
    least(last_day(month_start), end_date) AS month_end
FROM (
    SELECT *, unnest(
        generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM resolve_stations
) AS asked
WHERE NOT EXISTS (
    FROM airport_weather AS stored
    WHERE stored.airport_code = asked.airport_code AND last_day(obs_date) = last_day(month_start)
)
