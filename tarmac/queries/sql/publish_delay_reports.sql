-- uses: delay_by_airline, delay_by_origin, delay_by_hour, delay_by_weekday, delay_cause_breakdown
-- uses: worst_routes, monthly_trend, cancellation_by_airline, monthly_airline_rank
-- uses: airports_above_average
SELECT report_name, row_count,
    if(report_name = 'delay_cause_breakdown', NULL, ifnull(covered, 0))::BIGINT AS flights_covered
FROM (
    SELECT 'delay_by_airline', count(*), sum(total_flights) FROM delay_by_airline
    UNION ALL SELECT 'delay_by_origin', count(*), sum(total_flights) FROM delay_by_origin
    UNION ALL SELECT 'delay_by_hour', count(*), sum(total_flights) FROM delay_by_hour
    UNION ALL SELECT 'delay_by_weekday', count(*), sum(total_flights) FROM delay_by_weekday
    UNION ALL SELECT 'delay_cause_breakdown', count(*), NULL FROM delay_cause_breakdown
    UNION ALL SELECT 'worst_routes', count(*), sum(total_flights) FROM worst_routes
    UNION ALL SELECT 'monthly_trend', count(*), sum(total_flights) FROM monthly_trend
    UNION ALL SELECT 'cancellation_by_airline', count(*), sum(total_flights)
        FROM cancellation_by_airline
    UNION ALL SELECT 'monthly_airline_rank', count(*), sum(total_flights) FROM monthly_airline_rank
    UNION ALL SELECT 'airports_above_average', count(*), sum(total_flights)
        FROM airports_above_average
) AS reports(report_name, row_count, covered)
