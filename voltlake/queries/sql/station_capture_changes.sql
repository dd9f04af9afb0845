WITH mirrored AS (
    SELECT * EXCLUDE (merged_at, is_deleted)
    FROM station_state
    WHERE NOT is_deleted AND station_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id
        ORDER BY merged_at DESC, station_name DESC, city DESC, county DESC, state DESC, zip_code DESC,
                 connector_type DESC, power_level_kw DESC, network DESC, num_ports DESC, status DESC,
                 latitude DESC, longitude DESC, last_updated DESC)
)
SELECT 'DELETE' AS cdc_action, station_id IN (SELECT station_id FROM station_source) AS is_update, *
FROM (FROM mirrored EXCEPT FROM station_source)
UNION ALL
SELECT 'INSERT', station_id IN (SELECT station_id FROM mirrored), *
FROM (FROM station_source EXCEPT FROM mirrored)
