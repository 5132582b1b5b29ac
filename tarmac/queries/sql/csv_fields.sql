SELECT file_name,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    NOT regexp_full_match(line_text, '\s*') AS is_filled,
    [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            if(is_header, ltrim(line_text, chr(65279)), line_text) || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1
        )
    ] AS fields
FROM flight_csv_lines
WHERE file_name LIKE '%.csv'
