-- uses: network_kpis, airline_scorecard, worst_airline_and_airport, top_origins
-- uses: top_destinations, top_risky_routes, cause_minutes
SELECT unnest(['total_flights', 'delay_rate', 'cancellation_rate', 'avg_arr_delay']) AS sheet,
    'all' AS item, unnest([total_flights, delay_rate, cancellation_rate, avg_arr_delay]) AS amount
FROM network_kpis
UNION ALL SELECT 'airline_delay_rate', airline, delay_rate FROM airline_scorecard
UNION ALL SELECT 'airline_cancellation_rate', airline, cancellation_rate FROM airline_scorecard
UNION ALL SELECT 'airline_arr_delay', airline, sum_arr_delay FROM airline_scorecard
UNION ALL SELECT 'worst_' || kind, code, delay_rate FROM worst_airline_and_airport
UNION ALL SELECT 'top_origins', airport, delay_rate FROM top_origins
UNION ALL SELECT 'top_destinations', airport, delay_rate FROM top_destinations
UNION ALL SELECT 'delay_causes', delay_cause, total_minutes FROM cause_minutes
UNION ALL SELECT 'top_risky_routes', route, avg_predicted_risk FROM top_risky_routes
    WHERE model_name = 'boosted_trees'
