-- uses: repair_flight_dates
SELECT * FROM repair_flight_dates
WHERE (diverted <> 0) IS NOT TRUE AND distance > 0
    AND month BETWEEN 1 AND 12 AND day_of_week BETWEEN 1 AND 7
    AND COLUMNS(['fl_date', 'op_unique_carrier', 'origin', 'dest']) IS NOT NULL
