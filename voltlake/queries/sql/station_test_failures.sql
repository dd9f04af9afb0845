WITH silver AS ${stations_silver}
SELECT 'unique' AS test_name, 'station_id' AS column_name, station_id::varchar AS failing_value, count(*) AS n_records
FROM silver WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'accepted_values', 'state', state, count(*)
FROM silver WHERE state NOT IN ('WA', 'CA', 'OR', 'KS', 'TX', 'NY', 'FL', 'CO', 'AZ', 'NV', 'IL', 'MA') GROUP BY state
UNION ALL
SELECT 'not_null', name, NULL, value
FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(station_id|station_name|city|state|power_level_kw|zip_code)$')) FROM silver
    ) ON COLUMNS(*)
)
WHERE value > 0
