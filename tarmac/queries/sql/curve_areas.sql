-- uses: curve_points
SELECT model_name, all_delayed + all_on_time AS scored_flights,
    all_delayed / scored_flights AS prevalence,
    sum(roc_strip) FILTER (has_both_classes) AS roc_auc,
    sum(pr_strip) FILTER (has_both_classes) AS pr_auc
FROM (
    SELECT *,
        (fpr - lag(fpr, 1, 0) OVER downward)
            * (recall + lag(recall, 1, 0) OVER downward) / 2 AS roc_strip,
        (recall - lag(recall, 1, 0) OVER downward)
            * (precision + lag(precision, 1, 1) OVER downward) / 2 AS pr_strip
    FROM curve_points
    WINDOW downward AS (PARTITION BY model_name ORDER BY threshold DESC)
)
GROUP BY model_name, all_delayed, all_on_time
