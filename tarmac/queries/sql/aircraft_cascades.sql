-- uses: flown_legs
WITH RECURSIVE links AS (
    SELECT leg.leg_id, inbound.leg_id AS inbound_id,
        least(leg.late_aircraft_delay, inbound.arr_delay) AS inherited_minutes
    FROM flown_legs AS leg
    ASOF JOIN flown_legs AS inbound
        ON leg.tail_number = inbound.tail_number AND leg.due > inbound.due
    WHERE leg.late_aircraft_delay > 0 AND inbound.arr_delay > 0 AND ifnull(inbound.diverted, 0) = 0
        AND upper(trim(inbound.dest)) = upper(trim(leg.origin)) AND leg.due - inbound.due <= 24 * 60
), chains AS (
    SELECT inbound_id AS cascade_id, 0 AS leg, inbound_id AS leg_id,
        NULL::DOUBLE AS inherited_minutes
    FROM links WHERE inbound_id NOT IN (SELECT leg_id FROM links)
    UNION ALL
    SELECT cascade_id, leg + 1, links.leg_id, links.inherited_minutes
    FROM chains JOIN links ON inbound_id = chains.leg_id
)
SELECT cascade_id, leg, leg_id, tail_number, to_timestamp(60 * due) AS scheduled_departure,
    upper(trim(origin)) AS origin, upper(trim(dest)) AS dest, arr_delay, inherited_minutes,
    sum(inherited_minutes) OVER (PARTITION BY cascade_id) AS knock_on_minutes
FROM chains JOIN flown_legs USING (leg_id)
