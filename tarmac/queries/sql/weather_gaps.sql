WITH every_hour AS (
    SELECT airport_code, month,
        unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS moment
    FROM (SELECT DISTINCT airport_code, date_trunc('month', obs_date) AS month FROM airport_weather)
), missing AS (
    SELECT *, moment - to_hours(row_number() OVER in_order) AS stretch
    FROM every_hour
    ANTI JOIN airport_weather AS stored
        ON stored.airport_code = every_hour.airport_code AND obs_date + to_hours(obs_hour) = moment
    WINDOW in_order AS (PARTITION BY every_hour.airport_code, month ORDER BY moment)
)
SELECT airport_code, min(moment)::DATE AS first_missing_date,
    hour(min(moment))::INT AS first_missing_hour, count(*)::INT AS missing_hours
FROM missing
GROUP BY airport_code, month, stretch
