SELECT *, count(*) AS copies FROM flights_raw GROUP BY ALL HAVING copies > 1
