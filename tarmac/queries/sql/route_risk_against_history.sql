-- uses: route_risk, flight_summaries
SELECT route_risk.*,
    ifnull(total_flights, 0) AS history_flights,
    if(total_flights >= 100, delay_rate, NULL) AS history_delay_rate,
    avg_predicted_risk - history_delay_rate AS risk_gap
FROM route_risk LEFT JOIN flight_summaries ON flight_summaries.route = route_risk.route
