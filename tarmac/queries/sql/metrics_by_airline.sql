WITH ranked AS (
    SELECT model_name, op_unique_carrier AS airline, actual_is_delayed::INT AS late,
        (predicted_delay_probability >= 0.5)::INT AS flagged,
        (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank
    FROM flight_scores WHERE actual_is_delayed IS NOT NULL
    WINDOW upward AS (
        PARTITION BY model_name, op_unique_carrier ORDER BY predicted_delay_probability
    )
)
SELECT model_name, airline, count(*) AS scored_flights, avg(late) AS prevalence,
    ifnull(avg(late) FILTER (flagged = 1), 0) AS precision,
    ifnull(avg(flagged) FILTER (late = 1), 0) AS recall,
    (sum(late * mean_rank) - sum(late) * (sum(late) + 1) / 2)
        / nullif(sum(late) * sum(1 - late), 0) AS roc_auc
FROM ranked
GROUP BY model_name, airline
