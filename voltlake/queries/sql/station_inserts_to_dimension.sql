SELECT insert_id, station_id, outcome, station.city, station.state, station.power_level_kw, station.num_ports,
       station_status, charging_tier
FROM (
    SELECT insert_id, station_id, coalesce(obstacle, if(station_id IN (
        SELECT station_id FROM ${stations_silver station_state=requested_stations}), 'PUBLISHED', 'FILTERED')) AS outcome
    FROM ${station_request_obstacles}
) LEFT JOIN (
    SELECT *, 'PUBLISHED' AS outcome FROM ${stations_dimension station_state=requested_stations}
) AS station USING (station_id, outcome)
