-- uses: decisions, curve_areas
SELECT model_name, cut, scored_flights, threshold,
    avg((is_flagged = is_delayed)::INT) AS accuracy,
    ifnull(avg(is_delayed::INT) FILTER (is_flagged), 0) AS precision,
    ifnull(avg(is_flagged::INT) FILTER (is_delayed), 0) AS recall,
    ifnull(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
    roc_auc
FROM decisions JOIN curve_areas USING (model_name)
GROUP BY model_name, cut, scored_flights, threshold, roc_auc
