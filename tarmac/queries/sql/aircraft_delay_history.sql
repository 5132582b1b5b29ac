-- uses: flown_legs
WITH pairs AS (
    SELECT leg.leg_id, other.leg_id AS other_id, other.arr_delay, leg.due - other.lands AS age,
        other.due < leg.due AND other.lands > leg.due AS is_awaited,
        age BETWEEN 0 AND 168 * 60 - 1 AS is_recent
    FROM flown_legs AS leg JOIN flown_legs AS other USING (tail_number)
)
SELECT leg_id, tail_number, to_timestamp(60 * due) AS scheduled_departure,
    count(*) FILTER (is_recent) AS recent_arrivals,
    count(*) FILTER (is_recent AND pairs.arr_delay >= 15) AS recent_late_arrivals,
    avg(pairs.arr_delay) FILTER (is_recent) AS recent_avg_arr_delay,
    first(pairs.arr_delay ORDER BY age, other_id) FILTER (is_recent) AS last_arr_delay,
    min(age) FILTER (is_recent) AS minutes_since_landing,
    bool_or(is_awaited IS TRUE) AS inbound_outstanding,
    (dep_delay >= 15) IS TRUE AS is_departure_delayed
FROM flown_legs JOIN pairs USING (leg_id)
GROUP BY leg_id, tail_number, due, dep_delay
