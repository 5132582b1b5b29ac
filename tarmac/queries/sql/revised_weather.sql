-- uses: hourly_weather
SELECT * FROM (
    SELECT airport_code, obs_date, obs_hour,
        unnest(['precip_in', 'visibility_mi', 'wind_speed_mph']) AS measure_name,
        unnest([stored.precip_in, stored.visibility_mi, stored.wind_speed_mph]) AS stored_value,
        unnest([paged.precip_in, paged.visibility_mi, paged.wind_speed_mph]) AS revised_value
    FROM airport_weather AS stored
    JOIN hourly_weather AS paged USING (airport_code, obs_date, obs_hour)
)
WHERE revised_value IS NOT NULL AND revised_value IS DISTINCT FROM stored_value
