-- uses: stream_flight_files
SELECT * EXCLUDE (file_name) FROM stream_flight_files
