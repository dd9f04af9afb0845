WITH counted (check_name, rows_checked, rows_failed) AS (
    SELECT 'SCHEMA_CHECK', count(*), count(*) FILTER (len(raw_data) <> 25) FROM ${raw_registrations}
    UNION ALL
    SELECT 'BUSINESS_RULE', count(*), count(*) FILTER (
        coalesce(ev_type, '') NOT IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)'))
    FROM ${registrations_silver}
    UNION ALL
    SELECT 'REFERENTIAL_INTEGRITY', count(DISTINCT (state, upper(city))),
           (SELECT count(*) FROM ${cities_without_stations})
    FROM ${registrations_fact} WHERE state IS NOT NULL AND city IS NOT NULL
    UNION ALL
    SELECT 'FRESHNESS_CHECK', 1, if(max(loaded_at) >= TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 48 HOUR, 0, 1)
    FROM ${raw_registrations}
)
SELECT *, CASE WHEN rows_failed = 0 THEN 'PASS' WHEN check_name = 'SCHEMA_CHECK' THEN 'FAIL' ELSE 'WARN' END AS status
FROM counted
