-- uses: weather_of_missing_months
SELECT * FROM airport_weather
UNION ALL
SELECT * FROM weather_of_missing_months WHERE obs_date BETWEEN '2024-11-01' AND '2025-03-10'
