-- uses: csv_fields, csv_headers
SELECT file_name,
    count(*) FILTER (is_filled AND NOT is_header) AS data_rows,
    ifnull(array_to_string(missing, ','), '') AS missing_columns,
    data_rows = 0 OR len(missing) = 24 AS is_skipped
FROM csv_fields JOIN csv_headers USING (file_name)
GROUP BY file_name, missing
