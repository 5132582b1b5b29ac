-- uses: hourly_weather
SELECT *, false AS is_new FROM airport_weather
UNION ALL
SELECT *, true FROM hourly_weather
ANTI JOIN airport_weather USING (airport_code, obs_date, obs_hour)
