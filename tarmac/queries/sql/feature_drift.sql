-- uses: flights_with_typical_weather
WITH counts AS (
    SELECT feature,
        count(*) FILTER (is_training) AS earlier, count(*) FILTER (NOT is_training) AS later,
        (sum(earlier) OVER (PARTITION BY feature))::BIGINT AS training_rows,
        (sum(later) OVER (PARTITION BY feature))::BIGINT AS later_rows,
        greatest(earlier / training_rows, 1e-6) AS p, greatest(later / later_rows, 1e-6) AS q
    FROM (
        SELECT is_training, op_unique_carrier, origin, dest,
            COLUMNS(['month', 'day_of_week', 'dep_hour'])::VARCHAR,
            ceil(distance / 250)::VARCHAR AS distance,
            ceil(precip_in / 0.125)::VARCHAR AS precip_in,
            ceil(visibility_mi)::VARCHAR AS visibility_mi,
            ceil(wind_speed_mph / 5)::VARCHAR AS wind_speed_mph
        FROM flights_with_typical_weather
    ) UNPIVOT (bin FOR feature IN (COLUMNS(* EXCLUDE (is_training))))
    GROUP BY feature, bin
)
SELECT feature, training_rows, later_rows,
    sum((q - p) * ln(q / p)) AS stability_index,
    sum(if(earlier = 0, later, 0)) / later_rows AS unseen_share
FROM counts WHERE training_rows > 0 AND later_rows > 0
GROUP BY feature, training_rows, later_rows
