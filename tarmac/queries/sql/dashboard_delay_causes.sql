-- uses: cause_minutes
SELECT *, list_position(['late_aircraft', 'carrier', 'nas', 'weather', 'security'], delay_cause)
    AS display_order
FROM cause_minutes
