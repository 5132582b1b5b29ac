-- uses: flights_with_typical_weather
WITH flights AS (
    SELECT *, [month, day_of_week, dep_hour, distance, precip_in, visibility_mi, wind_speed_mph]
        AS numbers
    FROM flights_with_typical_weather
), scales AS (
    SELECT slot, avg(number) AS mean, if(min(number) = max(number), 1, stddev_pop(number)) AS unit
    FROM (SELECT unnest(numbers) AS number, unnest(range(7)) AS slot FROM flights WHERE is_training)
    GROUP BY slot
)
SELECT *, [(numbers[i] - scale[i].mean) / scale[i].unit FOR i IN range(1, 8)] AS z
FROM (SELECT *, (SELECT list(scales ORDER BY slot) FROM scales) AS scale FROM flights)
