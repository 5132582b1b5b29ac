-- uses: repair_flight_dates, rebuild_clean_flights, rebuild_flight_features
SELECT
    (SELECT count(*) FROM flights_raw) AS raw_row_count,
    (SELECT count(fl_date) FROM repair_flight_dates) AS rows_with_date,
    (SELECT count(*) FROM rebuild_clean_flights) AS clean_row_count,
    (SELECT count(*) FROM airport_weather) AS weather_row_count,
    count(*) AS feature_row_count,
    count(coalesce(precip_in, visibility_mi, wind_speed_mph)) AS features_with_weather,
    count(*) FILTER (is_arrival_delayed) AS delayed_flights,
    0::BIGINT AS prediction_row_count
FROM rebuild_flight_features
