-- uses: reported_flights
-- The measures at each grain that a report needs. Rounding to two places is done on integers.
SELECT
    concat_ws(' ',
        if(grouping(month_start) = 0, 'month', NULL), if(grouping(airline) = 0, 'airline', NULL),
        if(grouping(origin) = 0, 'origin', NULL), if(grouping(dest) = 0, 'dest', NULL),
        if(grouping(route) = 0, 'route', NULL), if(grouping(dep_hour) = 0, 'hour', NULL),
        if(grouping(day_of_week) = 0, 'weekday', NULL)
    ) AS grain,
    month_start, airline, origin, dest, route, dep_hour, day_of_week,
    count(*) AS total_flights,
    count(*) FILTER (is_arrival_delayed) AS delayed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    avg(is_arrival_delayed::INT) AS delay_rate,
    avg(cancelled::INT) AS cancellation_rate,
    sum(arr_delay) AS sum_arr_delay,
    avg(arr_delay) AS avg_arr_delay,
    (20000 * delayed_flights + total_flights) // nullif(2 * total_flights, 0) / 100
        AS delay_rate_pct,
    (20000 * cancelled_flights + total_flights) // nullif(2 * total_flights, 0) / 100
        AS cancellation_rate_pct,
    sign(sum_arr_delay) * (
        (round(abs(sum_arr_delay) * 1e6)::HUGEINT + 5000 * count(arr_delay))
        // nullif(10000 * count(arr_delay), 0)
    ) / 100 AS avg_arr_delay_min
FROM reported_flights
GROUP BY GROUPING SETS (
    (), month_start, airline, (month_start, airline), origin, dest, route, dep_hour, day_of_week
)
