-- uses: stream_flight_files
WITH sides AS (
    SELECT * FROM stream_flight_files UNION ALL BY NAME SELECT * FROM flights_raw
), repaired AS (
    SELECT * REPLACE (
        ifnull(
            fl_date, if(year BETWEEN 1 AND 9999, try(make_date(year, month, day_of_month)), NULL)
        ) AS fl_date
    )
    FROM sides
), contents AS (
    SELECT file_name, to_json(struct_pack(*COLUMNS(* EXCLUDE (file_name))))::VARCHAR AS content
    FROM repaired
), judged AS (
    SELECT file_name,
        bool_or(file_name IS NULL) OVER (PARTITION BY content) AS is_stored,
        file_name > min(file_name) OVER (PARTITION BY content) AS is_resent
    FROM contents
    QUALIFY file_name IS NOT NULL
)
SELECT file_name,
    count(*) AS data_rows,
    count(*) FILTER (is_stored) AS already_stored,
    count(*) FILTER (is_resent AND NOT is_stored) AS in_earlier_file,
    data_rows - already_stored - in_earlier_file AS new_rows
FROM judged
GROUP BY file_name
