-- uses: weather_records
SELECT * EXCLUDE (page_offset) FROM weather_records
