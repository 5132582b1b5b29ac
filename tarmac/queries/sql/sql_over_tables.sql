-- uses: reported_flights
SELECT month_start, cancellation_code, count(*) AS cancelled_flights,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share_of_month_pct
FROM reported_flights WHERE cancelled
GROUP BY month_start, cancellation_code
