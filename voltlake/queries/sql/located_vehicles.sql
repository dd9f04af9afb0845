-- The fact rows that have a valid point.
SELECT *, try_cast(split_part(vehicle_location, ' ', 2)[2:] AS double) AS x,
       try_cast(split_part(vehicle_location, ' ', 3)[:-2] AS double) AS y
FROM ${registrations_fact}
WHERE regexp_full_match(vehicle_location, 'POINT [(][+-]?[0-9]+([.][0-9]+)? [+-]?[0-9]+([.][0-9]+)?[)]')
    AND abs(x) <= 180 AND abs(y) <= 90
