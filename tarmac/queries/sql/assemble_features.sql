-- uses: standardized_flights, encode_categories
SELECT flight_date, op_unique_carrier, origin, dest,
    is_arrival_delayed::INT AS is_arrival_delayed,
    (SELECT max(slot_index) + 1 FROM encode_categories) AS vector_size,
    range(7)::INT[] || [
        slot FOR slot IN [airline.slot_index, departure.slot_index, arrival.slot_index]
        IF slot IS NOT NULL
    ] AS slot_indices,
    list_resize(z, len(slot_indices), 1) AS slot_values
FROM standardized_flights
JOIN encode_categories AS airline
    ON airline.feature = 'op_unique_carrier' AND airline.category = op_unique_carrier
JOIN encode_categories AS departure ON departure.feature = 'origin' AND departure.category = origin
JOIN encode_categories AS arrival ON arrival.feature = 'dest' AND arrival.category = dest
WHERE scale IS NOT NULL
