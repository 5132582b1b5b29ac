-- uses: repair_flight_dates
SELECT *, concat_ws(',',
    if(diverted <> 0, 'diverted', NULL),
    if(distance > 0, NULL, 'bad_distance'),
    if(month BETWEEN 1 AND 12, NULL, 'bad_month'),
    if(day_of_week BETWEEN 1 AND 7, NULL, 'bad_day_of_week'),
    if(fl_date IS NULL, 'no_date', NULL),
    if(op_unique_carrier IS NULL, 'no_carrier', NULL),
    if(origin IS NULL, 'no_origin', NULL),
    if(dest IS NULL, 'no_dest', NULL)
) AS reasons
FROM repair_flight_dates
WHERE reasons <> ''
