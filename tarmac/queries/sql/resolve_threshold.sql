-- uses: training_reports, reported_models
SELECT run_id, best_model,
    ifnull(winner.threshold, 0.5) AS threshold, winner.threshold IS NULL AS is_default
FROM training_reports
LEFT JOIN (FROM reported_models WHERE is_best) AS winner USING (run_id)
