-- uses: flight_summaries
SELECT month_start, airline, total_flights, delay_rate_pct, (
    SELECT 1 + count(*)::INT FROM flight_summaries AS rival
    WHERE rival.grain = own.grain AND rival.month_start = own.month_start
        AND rival.delay_rate_pct > own.delay_rate_pct
) AS delay_rank
FROM flight_summaries AS own WHERE grain = 'month airline'
