WITH clocks AS (
    SELECT legs.* REPLACE (upper(trim(tail_number)) AS tail_number), time_zone,
        fl_date + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) AS clock
    FROM flight_legs AS legs
    JOIN airports ON airport_code = upper(trim(origin))
    JOIN pg_timezone_names() AS zones ON zones.name = time_zone
    WHERE trim(tail_number) <> '' AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
        AND fl_date IS NOT NULL
), instants AS (
    -- A clock time that occurs twice means its first occurrence.
    SELECT *, timezone(time_zone, clock) - INTERVAL 1 HOUR AS hour_before,
        epoch(hour_before)::BIGINT // 60
            + if(timezone(time_zone, hour_before) = clock, 0, 60) AS due,
        floor(crs_elapsed_time + arr_delay)::BIGINT AS duration
    FROM clocks
)
SELECT *, if(ifnull(diverted, 0) = 0 AND duration > 0, due + duration, NULL) AS lands
FROM instants
QUALIFY leg_id = max(leg_id) OVER (PARTITION BY tail_number, due) AND cancelled IS DISTINCT FROM 1
