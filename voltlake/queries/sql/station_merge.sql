-- Replays each station's changes one at a time, on each of its state rows or starting from no row.
WITH RECURSIVE steps AS (
    SELECT station_id AS id, cdc_action, is_update,
           row_number() OVER (PARTITION BY station_id ORDER BY change_seq) AS step,
           struct_pack(station_id, station_name, city, county, state, zip_code, connector_type, power_level_kw,
                       network, num_ports, status, latitude, longitude, last_updated) AS image
    FROM (SELECT DISTINCT * FROM ${station_changes})
), stored AS (
    SELECT station_id AS id, merged_at, is_deleted,
           struct_pack(station_id, station_name, city, county, state, zip_code, connector_type, power_level_kw,
                       network, num_ports, status, latitude, longitude, last_updated) AS image
    FROM station_state
), replay AS (
    SELECT id, 0::bigint AS step, image, merged_at, is_deleted
    FROM stored FULL JOIN (SELECT DISTINCT id FROM steps) USING (id)
    UNION ALL
    SELECT id, step, if(writes, new_image, image), if(writes OR removes, TIMESTAMP '2026-06-01 00:00:00', merged_at),
           CASE WHEN writes THEN false WHEN removes THEN true ELSE is_deleted END
    FROM (
        SELECT replay.* REPLACE (steps.step AS step), steps.image AS new_image,
               cdc_action = 'INSERT' AND (replay.image IS NULL OR is_update) AS writes,
               cdc_action = 'DELETE' AND replay.image IS NOT NULL AND NOT is_update AS removes
        FROM replay JOIN steps ON steps.id = replay.id AND steps.step = replay.step + 1
    )
)
SELECT unnest(image), merged_at, is_deleted
FROM replay ANTI JOIN steps ON steps.id = replay.id AND steps.step = replay.step + 1
WHERE replay.image IS NOT NULL
