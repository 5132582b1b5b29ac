-- uses: rebuild_clean_flights
SELECT
    CASE WHEN share >= 0.01 THEN 'large' WHEN share >= 0.0025 THEN 'medium'
        WHEN share >= 0.0005 THEN 'small' ELSE 'non_hub' END AS hub_size,
    count(DISTINCT origin) AS airports,
    count(*) AS total_flights,
    avg(is_arrival_delayed::INT) AS delay_rate,
    avg(cancelled::INT) AS cancellation_rate,
    avg(arr_delay) AS avg_arr_delay
FROM (
    SELECT *, count(*) OVER (PARTITION BY origin) / count(*) OVER () AS share
    FROM rebuild_clean_flights
)
GROUP BY hub_size
