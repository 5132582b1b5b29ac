-- uses: weather_records
SELECT airport_code, obs_date, obs_hour,
    max(reading) FILTER (datatype = 'HourlyPrecipitation') AS precip_in,
    max(reading) FILTER (datatype = 'HourlyVisibility') AS visibility_mi,
    max(reading) FILTER (datatype = 'HourlyWindSpeed') AS wind_speed_mph
FROM (
    SELECT * FROM weather_records JOIN weather_stations USING (station_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY airport_code, obs_date, obs_hour, datatype
        ORDER BY page_offset DESC, page_id DESC, record_no DESC
    )
)
GROUP BY ALL
