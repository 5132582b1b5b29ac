UNPIVOT (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (diverted = 0 OR diverted IS NULL) AS not_diverted,
        count(*) FILTER (distance > 0) AS positive_distance,
        count(*) FILTER (month BETWEEN 1 AND 12) AS valid_month,
        count(*) FILTER (day_of_week BETWEEN 1 AND 7) AS valid_day_of_week,
        count(fl_date) AS has_date,
        count(op_unique_carrier) AS has_carrier,
        count(origin) AS has_origin,
        count(dest) AS has_dest
    FROM flights_raw
) ON COLUMNS(*) INTO NAME check_name VALUE passing_rows
