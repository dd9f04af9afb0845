WITH bronze AS ${raw_fields},
staging AS (
    SELECT count(*) FILTER (NOT is_corrupt) AS documents, coalesce(sum(record_count), 0)::bigint AS records
    FROM ${registration_files_stage}
), counted (check_name, check_type, threshold, failed) AS (
    SELECT 'NULL_VIN_CHECK', 'NULL_CHECK', 100, count(*) FROM bronze WHERE coalesce(vin, '') = ''
    UNION ALL
    SELECT 'NULL_MAKE_CHECK', 'NULL_CHECK', 95, count(*) FROM bronze WHERE coalesce(make, '') = ''
    UNION ALL
    SELECT 'DUPLICATE_VIN_YEAR', 'DUPLICATE_CHECK', 0, count(*) FROM ${duplicate_vin_years}
    UNION ALL
    SELECT 'ROW_COUNT_STAGING_VS_BRONZE', 'ROW_COUNT_MATCH', 0, abs(count(*) - (SELECT records FROM staging))
    FROM bronze
), rated AS (
    SELECT *,
           if(checked = 0, 100, ((20000 * (checked - failed) + checked) // (2 * checked)) / 100)::decimal(5, 2) AS rate
    FROM (SELECT *, (SELECT count(*) FROM bronze) AS checked FROM counted)
)
SELECT check_name, 'raw_registrations' AS table_name, 'BRONZE' AS layer, check_type,
       checked AS rows_checked, failed AS rows_failed, if(check_type = 'NULL_CHECK', rate, NULL) AS pass_rate,
       CASE WHEN check_name = 'NULL_MAKE_CHECK' THEN if(rate >= 95, 'PASS', if(rate >= 90, 'WARN', 'FAIL'))
            WHEN check_type = 'ROW_COUNT_MATCH' AND (SELECT documents FROM staging) = 0 THEN 'PASS'
            ELSE if(failed = 0, 'PASS', 'WARN') END AS status,
       threshold::decimal(5, 2) AS threshold
FROM rated
