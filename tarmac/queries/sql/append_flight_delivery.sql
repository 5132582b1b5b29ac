-- uses: ingest_flight_files
SELECT date_trunc('month', fl_date)::DATE AS month_start,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after
FROM (
    SELECT fl_date, false AS is_added FROM flights_raw
    UNION ALL SELECT fl_date, true FROM ingest_flight_files
)
GROUP BY ALL
