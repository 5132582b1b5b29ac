-- uses: hourly_weather
SELECT * FROM hourly_weather
