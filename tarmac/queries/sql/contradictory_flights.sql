-- uses: reported_flights
SELECT airline,
    count(*) AS total_flights,
    count(*) FILTER (month <> month(flight_date)) AS wrong_month,
    count(*) FILTER (day_of_week <> isodow(flight_date)) AS wrong_weekday,
    count(*) FILTER ((crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60) IS NOT TRUE)
        AS unusable_departure_time,
    count(arr_delay) FILTER (cancelled) AS cancelled_but_arrived,
    count(*) FILTER (NOT cancelled AND arr_delay IS NULL) AS flown_without_arrival,
    count(*) FILTER (is_arrival_delayed AND 1 <= abs(
        carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay - arr_delay
    )) AS causes_do_not_add_up,
    count(*) FILTER (regexp_matches(airline || route, '[a-z ]')) AS untidy_codes
FROM reported_flights
GROUP BY airline
