SELECT request_id, airport_code, station_id, start_date, end_date
FROM weather_requests
JOIN weather_stations ON ifnull(len(airports), 0) = 0 OR list_contains(airports, airport_code)
