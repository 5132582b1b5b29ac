-- uses: csv_fields, csv_headers
WITH texts AS (
    SELECT file_name, list_distinct(names) AS keys, [
        if(text IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, text)
        FOR text IN [fields[list_position(names, name)] FOR name IN keys]
    ] AS texts
    FROM csv_fields JOIN csv_headers USING (file_name)
    WHERE is_filled AND NOT is_header AND len(missing) < 24
), typed AS (
    SELECT file_name,
        [
            if(
                regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(text AS DOUBLE)),
                try_cast(text AS DOUBLE), NULL
            ) FOR text IN texts
        ] AS numbers,
        map(keys, texts) AS word,
        map(keys, numbers) AS number,
        map(keys, [if(n = floor(n), try_cast(n AS INT), NULL) FOR n IN numbers]) AS whole,
        split_part(word['fl_date'], ' ', 1) AS day
    FROM texts
)
SELECT file_name,
    whole['year'] AS year, whole['month'] AS month,
    whole['day_of_month'] AS day_of_month, whole['day_of_week'] AS day_of_week,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') AND day NOT LIKE '%0000%'
        THEN try_strptime(day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE
    END AS fl_date,
    word['op_unique_carrier'] AS op_unique_carrier, word['origin'] AS origin, word['dest'] AS dest,
    whole['crs_dep_time'] AS crs_dep_time, whole['dep_time'] AS dep_time,
    number['dep_delay'] AS dep_delay,
    whole['crs_arr_time'] AS crs_arr_time, whole['arr_time'] AS arr_time,
    number['arr_delay'] AS arr_delay,
    number['cancelled'] AS cancelled, word['cancellation_code'] AS cancellation_code,
    number['diverted'] AS diverted, number['air_time'] AS air_time, number['distance'] AS distance,
    number['carrier_delay'] AS carrier_delay, number['weather_delay'] AS weather_delay,
    number['nas_delay'] AS nas_delay, number['security_delay'] AS security_delay,
    number['late_aircraft_delay'] AS late_aircraft_delay
FROM typed
