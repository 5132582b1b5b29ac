-- uses: reported_flights
SELECT month_start, airline, origin, dep_hour,
    count(*) AS total_flights,
    count(*) FILTER (is_arrival_delayed) AS delayed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    avg(arr_delay) AS avg_arr_delay,
    sum(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay$')) AS "\1_minutes"
FROM reported_flights
GROUP BY CUBE (month_start, airline, origin, dep_hour)
HAVING count(*) > 0
