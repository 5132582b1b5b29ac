-- uses: rebuild_clean_flights
SELECT *,
    op_unique_carrier AS airline,
    concat(origin, '-', dest) AS route,
    date_trunc('month', flight_date)::DATE AS month_start
FROM rebuild_clean_flights
