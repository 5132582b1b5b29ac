-- uses: rebuild_clean_flights
WITH codes AS (
    SELECT position, feature, category,
        count(*) FILTER (flight_date < '2025-03-01') AS training_rows,
        CASE WHEN training_rows >= 50 THEN 'frequent' WHEN training_rows > 0 THEN 'rare'
            ELSE 'unseen' END AS status
    FROM (
        SELECT flight_date, unnest([1, 2, 3]) AS position,
            unnest(['op_unique_carrier', 'origin', 'dest']) AS feature,
            unnest([op_unique_carrier, origin, dest]) AS category
        FROM rebuild_clean_flights
    )
    GROUP BY position, feature, category
)
SELECT feature, category, training_rows, status,
    CASE WHEN training_rows > 0 THEN 6 + dense_rank() OVER (
        PARTITION BY training_rows > 0 ORDER BY position, status, if(status = 'rare', '', category)
    ) END::INT AS slot_index,
    feature || '=' || CASE status WHEN 'frequent' THEN category WHEN 'rare' THEN 'infrequent' END
        AS slot_name
FROM codes
