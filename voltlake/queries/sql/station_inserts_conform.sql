WITH requests AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::json, NULL) END AS body
    FROM station_inserts
), typed AS (
    SELECT insert_id, body,
           try_cast(try_cast(body ->> 'station_id' AS decimal(38, 0)) AS bigint) AS station_id,
           body ->> 'station_name' AS station_name, body ->> 'city' AS city, body ->> 'county' AS county,
           body ->> 'state' AS state, body ->> 'zip_code' AS zip_code, body ->> 'connector_type' AS connector_type,
           try_cast(try_cast(body ->> 'power_level_kw' AS decimal(38, 0)) AS bigint) AS power_level_kw,
           body ->> 'network' AS network,
           if(json_exists(body, 'num_ports'),
              try_cast(try_cast(body ->> 'num_ports' AS decimal(38, 0)) AS bigint), 1) AS num_ports,
           if(json_exists(body, 'status'), body ->> 'status', 'Active') AS status,
           try_cast(body ->> 'latitude' AS decimal(10, 6)) AS latitude,
           try_cast(body ->> 'longitude' AS decimal(10, 6)) AS longitude,
           CASE WHEN NOT json_exists(body, 'last_updated') THEN received_at
                WHEN length(body ->> 'last_updated') = 19
                THEN try_strptime(body ->> 'last_updated', '%Y-%m-%d %H:%M:%S') END AS last_updated
    FROM requests
), judged AS (
    SELECT *, if(body IS NULL, ['payload'], list_filter([
        if(station_id IS NULL, 'station_id', NULL),
        if(station_name IS NULL OR length(station_name) > 200, 'station_name', NULL),
        if(city IS NULL OR length(city) > 100, 'city', NULL),
        if(county IS NULL OR length(county) > 100, 'county', NULL),
        if(state IS NULL OR length(state) > 2, 'state', NULL),
        if(zip_code IS NULL OR length(zip_code) > 10, 'zip_code', NULL),
        if(connector_type IS NULL OR length(connector_type) > 50, 'connector_type', NULL),
        if(power_level_kw IS NULL, 'power_level_kw', NULL),
        if(length(network) > 100, 'network', NULL),
        if(num_ports IS NULL AND (body ->> 'num_ports') IS NOT NULL, 'num_ports', NULL),
        if(length(status) > 20, 'status', NULL),
        if(latitude IS NULL AND (body ->> 'latitude') IS NOT NULL, 'latitude', NULL),
        if(longitude IS NULL AND (body ->> 'longitude') IS NOT NULL, 'longitude', NULL),
        if(last_updated IS NULL AND (body ->> 'last_updated') IS NOT NULL, 'last_updated', NULL)
    ], lambda name: name IS NOT NULL)) AS bad_columns
    FROM typed
)
SELECT insert_id, true AS accepted, bad_columns, * EXCLUDE (insert_id, body, bad_columns)
FROM judged WHERE len(bad_columns) = 0
UNION ALL BY NAME
SELECT insert_id, false AS accepted, bad_columns FROM judged WHERE len(bad_columns) > 0
