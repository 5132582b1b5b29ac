-- uses: csv_fields
SELECT file_name,
    [
        if(name = 'reporting_airline', 'op_unique_carrier', name)
        FOR name IN [
            replace(trim(regexp_replace(lower(field), '\s+', ' ', 'g')), ' ', '_')
            FOR field IN fields
        ]
    ] AS names,
    [
        name FOR name IN [
            'year', 'month', 'day_of_month', 'day_of_week', 'fl_date', 'op_unique_carrier',
            'origin', 'dest', 'crs_dep_time', 'dep_time', 'dep_delay', 'crs_arr_time', 'arr_time',
            'arr_delay', 'cancelled', 'cancellation_code', 'diverted', 'air_time', 'distance',
            'carrier_delay', 'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay'
        ] IF name NOT IN names
    ] AS missing -- of the landing table's columns, in its order
FROM csv_fields
WHERE is_header
