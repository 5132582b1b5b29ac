SELECT model_name, route, count(*) AS scored_flights,
    avg(predicted_delay_probability) AS avg_predicted_risk
FROM flight_scores GROUP BY ALL
