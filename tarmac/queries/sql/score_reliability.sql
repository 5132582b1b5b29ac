SELECT model_name,
    least(floor(predicted_delay_probability * 10), 9) / 10 AS score_from,
    score_from + 0.1 AS score_to,
    count(*) AS scored_flights,
    avg(predicted_delay_probability) AS avg_predicted_risk,
    avg(actual_is_delayed::INT) AS delay_rate,
    avg_predicted_risk - delay_rate AS overstatement
FROM flight_scores WHERE actual_is_delayed IS NOT NULL
GROUP BY model_name, score_from
