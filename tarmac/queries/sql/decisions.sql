-- uses: tune_threshold
-- Each flight with a known outcome, once at the default and once at the tuned threshold.
SELECT model_name, actual_is_delayed AS is_delayed,
    unnest(['default', 'tuned']) AS cut,
    unnest([0.5, ifnull(tuned.threshold, 0.5)]) AS threshold,
    predicted_delay_probability >= unnest([0.5, ifnull(tuned.threshold, 0.5)]) AS is_flagged
FROM flight_scores LEFT JOIN tune_threshold AS tuned USING (model_name)
WHERE actual_is_delayed IS NOT NULL
