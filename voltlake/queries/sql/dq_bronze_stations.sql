WITH active AS (SELECT * FROM ${station_state} WHERE NOT is_deleted),
counted (check_name, check_type, threshold, severity, failed) AS (
    SELECT 'NULL_STATION_ID', 'NULL_CHECK', 100, 'FAIL', count(*) - count(station_id) FROM active
    UNION ALL
    SELECT 'DUPLICATE_STATION_ID', 'DUPLICATE_CHECK', 0, 'FAIL', count(*)
    FROM (SELECT station_id FROM active GROUP BY station_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'RANGE_POWER_LEVEL_KW', 'RANGE_CHECK', 100, 'WARN', count(*)
    FROM active WHERE power_level_kw NOT BETWEEN 1 AND 500
    UNION ALL
    SELECT 'ROW_COUNT_RAW_VS_BRONZE_PG', 'ROW_COUNT_MATCH', 0, 'WARN',
           abs(count(*) - (SELECT count(*) FROM station_source))
    FROM active
), rated AS (
    SELECT *,
           if(checked = 0, 100, ((20000 * (checked - failed) + checked) // (2 * checked)) / 100)::decimal(5, 2) AS rate
    FROM (SELECT *, (SELECT count(*) FROM active) AS checked FROM counted)
)
SELECT check_name, 'station_state' AS table_name, 'BRONZE' AS layer, check_type,
       checked AS rows_checked, failed AS rows_failed,
       (CASE check_type WHEN 'NULL_CHECK' THEN 100 WHEN 'RANGE_CHECK' THEN rate END)::decimal(5, 2) AS pass_rate,
       if(failed = 0, 'PASS', severity) AS status, threshold::decimal(5, 2) AS threshold
FROM rated
