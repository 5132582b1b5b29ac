-- uses: hourly_weather
SELECT incoming.* FROM hourly_weather AS incoming
ANTI JOIN airport_weather AS stored
    ON stored.airport_code = incoming.airport_code
    AND last_day(stored.obs_date) = last_day(incoming.obs_date)
