-- uses: standardized_flights
SELECT flight_date, op_unique_carrier, origin, dest, is_training,
    z[1] AS z_month, z[2] AS z_day_of_week, z[3] AS z_dep_hour, z[4] AS z_distance,
    z[5] AS z_precip_in, z[6] AS z_visibility_mi, z[7] AS z_wind_speed_mph
FROM standardized_flights
