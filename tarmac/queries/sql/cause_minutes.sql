-- uses: rebuild_clean_flights
SELECT
    unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS delay_cause,
    unnest([
        sum(carrier_delay), sum(weather_delay), sum(nas_delay), sum(security_delay),
        sum(late_aircraft_delay)
    ]) AS total_minutes
FROM rebuild_clean_flights
