-- uses: rebuild_flight_features
SELECT flight_date, origin, dep_hour, is_training,
    filled[1] AS precip_in, filled[2] AS visibility_mi, filled[3] AS wind_speed_mph,
    (list_count(filled) - list_count(observed))::INT AS imputed_count
FROM (
    SELECT *, flight_date < '2025-03-01' AS is_training,
        [precip_in, visibility_mi, wind_speed_mph] AS observed,
        [
            ifnull(precip_in, median(precip_in) FILTER (is_training) OVER ()),
            ifnull(visibility_mi, median(visibility_mi) FILTER (is_training) OVER ()),
            ifnull(wind_speed_mph, median(wind_speed_mph) FILTER (is_training) OVER ())
        ] AS filled
    FROM rebuild_flight_features
)
