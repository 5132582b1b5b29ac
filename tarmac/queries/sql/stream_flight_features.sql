-- uses: rebuild_flight_features
SELECT * FROM rebuild_flight_features
