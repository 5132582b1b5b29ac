-- uses: reported_flights
SELECT airline,
    list_max([edge FOR edge IN [-15, 0, 15, 30, 60, 120, 180] IF edge <= arr_delay])::DOUBLE
        AS minutes_from,
    count(*) AS flights,
    flights / sum(flights) OVER (PARTITION BY airline) AS share,
    sum(flights) OVER (PARTITION BY airline ORDER BY min(arr_delay) DESC)
        / sum(flights) OVER (PARTITION BY airline) AS share_this_late
FROM reported_flights WHERE arr_delay IS NOT NULL
GROUP BY airline, minutes_from
