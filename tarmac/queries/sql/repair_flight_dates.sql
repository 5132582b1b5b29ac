SELECT * REPLACE (
    coalesce(
        fl_date,
        CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day_of_month)) END
    ) AS fl_date
)
FROM flights_raw
