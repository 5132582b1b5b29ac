-- uses: reported_flights
SELECT airline,
    flight_date + 1 AS first_missing_date,
    (ifnull(lead(flight_date) OVER in_order - 1, max(flight_date) OVER ()) - flight_date)::INT
        AS missing_days,
    missing_days * least(count(*), lead(count(*)) OVER in_order) AS expected_flights
FROM reported_flights
GROUP BY airline, flight_date
WINDOW in_order AS (PARTITION BY airline ORDER BY flight_date)
QUALIFY missing_days > 0
