-- uses: rebuild_clean_flights
WITH classes AS (
    SELECT is_arrival_delayed AS is_delayed, count(*) AS flights,
        (SELECT count(*) FROM rebuild_clean_flights) AS total,
        (SELECT count(*) FROM rebuild_clean_flights WHERE is_arrival_delayed) AS delayed
    FROM rebuild_clean_flights GROUP BY is_arrival_delayed
), training AS (
    SELECT *, (total + 4) // 5 AS test_rows,
        delayed - (2 * test_rows * delayed + total) // (2 * total) AS train_delayed,
        total - test_rows - train_delayed AS train_on_time
    FROM classes
)
SELECT if(is_delayed, 'Delayed', 'On Time') AS class_name, flights,
    100 * flights / total AS share_pct,
    if(is_delayed, train_delayed, train_on_time) AS train_flights,
    (total - test_rows) / nullif(2 * train_flights, 0) AS balanced_weight,
    if(is_delayed, train_on_time / greatest(train_delayed, 1), 1) AS boosting_weight
FROM training
