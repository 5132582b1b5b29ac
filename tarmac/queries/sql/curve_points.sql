SELECT model_name, predicted_delay_probability AS threshold,
    count(*) FILTER (actual_is_delayed) AS delayed,
    count(*) FILTER (NOT actual_is_delayed) AS on_time,
    (sum(delayed) OVER downward)::BIGINT AS true_positives,
    (sum(on_time) OVER downward)::BIGINT AS false_positives,
    (sum(delayed) OVER model)::BIGINT AS all_delayed,
    (sum(on_time) OVER model)::BIGINT AS all_on_time,
    all_delayed > 0 AND all_on_time > 0 AS has_both_classes,
    true_positives / (true_positives + false_positives) AS precision,
    true_positives / nullif(all_delayed, 0) AS recall,
    false_positives / nullif(all_on_time, 0) AS fpr
FROM flight_scores
WHERE actual_is_delayed IS NOT NULL
GROUP BY model_name, predicted_delay_probability
WINDOW model AS (PARTITION BY model_name),
    downward AS (PARTITION BY model_name ORDER BY predicted_delay_probability DESC)
