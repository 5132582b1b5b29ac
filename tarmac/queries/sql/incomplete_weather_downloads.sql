WITH bodies AS (
    SELECT *, try_cast(response_body AS JSON) AS parsed,
        if(json_type(parsed) = 'OBJECT' AND (parsed ->> 'status') IS NULL, parsed, NULL) AS body
    FROM weather_pages
), measured AS (
    SELECT *, ifnull(json_array_length(body, '$.results'), 0) AS records,
        row_number() OVER (
            PARTITION BY station_id, month_start, page_offset ORDER BY records DESC
        ) = 1 AS is_longest
    FROM bodies
)
SELECT station_id, month_start,
    count(*) AS pages,
    count(*) - count(body) AS unreadable_pages,
    max(try_cast(body ->> '$.metadata.resultset.count' AS BIGINT)) AS expected_records,
    (sum(records) FILTER (is_longest))::BIGINT AS received_records
FROM measured
GROUP BY station_id, month_start
HAVING received_records < expected_records OR (expected_records IS NULL AND unreadable_pages > 0)
