-- uses: rebuild_flight_features
SELECT feature,
    count(amount) AS measured_flights,
    nullif(corr(arr_delay, amount), 'NaN') AS correlation,
    nullif(regr_slope(arr_delay, amount), 'NaN') AS minutes_per_unit
FROM unnest([
    'dep_delay', 'dep_hour', 'distance', 'precip_in', 'visibility_mi', 'wind_speed_mph'
]) AS features(feature)
LEFT JOIN (
    UNPIVOT (
        SELECT * REPLACE (dep_hour::DOUBLE AS dep_hour)
        FROM rebuild_flight_features WHERE isfinite(arr_delay)
    )
    ON dep_delay, dep_hour, distance, precip_in, visibility_mi, wind_speed_mph
    INTO NAME measured VALUE amount
) ON feature = measured AND isfinite(amount)
GROUP BY feature
