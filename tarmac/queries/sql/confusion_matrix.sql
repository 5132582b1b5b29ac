-- uses: decisions
SELECT model_name, cut,
    unnest(['On Time', 'On Time', 'Delayed', 'Delayed']) AS actual_class,
    unnest(['On Time', 'Delayed', 'On Time', 'Delayed']) AS predicted_class,
    threshold,
    unnest([
        count(*) FILTER (NOT is_delayed AND NOT is_flagged),
        count(*) FILTER (NOT is_delayed AND is_flagged),
        count(*) FILTER (is_delayed AND NOT is_flagged),
        count(*) FILTER (is_delayed AND is_flagged)
    ]) AS flights
FROM decisions
GROUP BY model_name, cut, threshold
