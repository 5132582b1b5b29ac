-- uses: rebuild_flight_features
SELECT * REPLACE (
    ifnull(precip_in, 0) AS precip_in,
    ifnull(visibility_mi, 10) AS visibility_mi,
    ifnull(wind_speed_mph, 8) AS wind_speed_mph
), flight_date < '2025-03-01' AS is_training
FROM rebuild_flight_features
