WITH elements AS (
    SELECT page_id, page_offset, station_id,
        unnest(results) AS element, generate_subscripts(results, 1)::INT - 1 AS record_no
    FROM (SELECT *, try_cast(response_body AS JSON) -> '$.results[*]' AS results FROM weather_pages)
), fields AS (
    SELECT *, element ->> 'date' AS stamp, element ->> 'value' AS text FROM elements
)
SELECT page_id, page_offset, record_no, station_id,
    try_cast(stamp[:10] AS DATE) AS obs_date,
    try_cast(stamp[12:13] AS INT) AS obs_hour,
    element ->> 'datatype' AS datatype,
    CASE
        WHEN ifnull(text, '') IN ('', 'T') THEN 0
        WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE
    END AS reading
FROM fields
WHERE regexp_matches(stamp, '^\d{4}-\d\d-\d\d[T ]\d\d:[0-5]\d:[0-5]\d(Z|[+-]\d\d:?\d\d)?$')
    AND obs_date IS NOT NULL AND obs_hour < 24
