WITH mirror AS (
    SELECT *, count(*) FILTER (NOT is_deleted) OVER (PARTITION BY station_id) AS active
    FROM ${station_merge}
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY is_deleted NULLS LAST) = 1
), compared AS (
    SELECT station_id, active, origin.station_id IS NOT NULL AS in_source, list_filter([
        if(mirror.station_name IS DISTINCT FROM origin.station_name, 'station_name', NULL),
        if(mirror.city IS DISTINCT FROM origin.city, 'city', NULL),
        if(mirror.county IS DISTINCT FROM origin.county, 'county', NULL),
        if(mirror.state IS DISTINCT FROM origin.state, 'state', NULL),
        if(mirror.zip_code IS DISTINCT FROM origin.zip_code, 'zip_code', NULL),
        if(mirror.connector_type IS DISTINCT FROM origin.connector_type, 'connector_type', NULL),
        if(mirror.power_level_kw IS DISTINCT FROM origin.power_level_kw, 'power_level_kw', NULL),
        if(mirror.network IS DISTINCT FROM origin.network, 'network', NULL),
        if(mirror.num_ports IS DISTINCT FROM origin.num_ports, 'num_ports', NULL),
        if(mirror.status IS DISTINCT FROM origin.status, 'status', NULL),
        if(mirror.latitude IS DISTINCT FROM origin.latitude, 'latitude', NULL),
        if(mirror.longitude IS DISTINCT FROM origin.longitude, 'longitude', NULL),
        if(mirror.last_updated IS DISTINCT FROM origin.last_updated, 'last_updated', NULL)
    ], lambda name: name IS NOT NULL) AS differences
    FROM mirror FULL JOIN station_source AS origin USING (station_id)
)
SELECT station_id,
       CASE WHEN active > 1 THEN 'DUPLICATE'
            WHEN active = 1 AND NOT in_source THEN 'EXTRA'
            WHEN active IS NULL THEN 'MISSING'
            WHEN active = 0 AND in_source THEN 'INACTIVE'
            WHEN active = 1 AND len(differences) > 0 THEN 'DIFFERENT' END AS problem,
       coalesce(active, 0) AS active_rows,
       if(problem = 'DIFFERENT', differences, []) AS differing_columns
FROM compared
WHERE problem IS NOT NULL
