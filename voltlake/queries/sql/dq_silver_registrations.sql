WITH checks (check_name, check_type, severity) AS (
    VALUES ('NULL_VIN_SILVER', 'NULL_CHECK', 'FAIL'), ('NULL_STATE_SILVER', 'NULL_CHECK', 'WARN'),
           ('RANGE_MODEL_YEAR', 'RANGE_CHECK', 'WARN'), ('RANGE_ELECTRIC_RANGE', 'RANGE_CHECK', 'WARN'),
           ('ROW_COUNT_BRONZE_VS_SILVER', 'ROW_COUNT_MATCH', 'FAIL')
), sized AS (
    SELECT *, check_type <> 'ROW_COUNT_MATCH' AS by_row, (SELECT count(*) FROM ${registrations_silver}) AS checked
    FROM checks
), counted AS (
    SELECT *, if(by_row, (SELECT count(*) FROM ${silver_rule_violations} WHERE failed_check = check_name),
                 greatest(checked - (SELECT count(*) FROM ${raw_registrations}), 0)) AS failed
    FROM sized
), rated AS (
    SELECT *,
           if(checked = 0, 100, ((20000 * (checked - failed) + checked) // (2 * checked)) / 100)::decimal(5, 2) AS rate
    FROM counted
)
SELECT check_name, 'registrations_silver' AS table_name, 'SILVER' AS layer, check_type,
       checked AS rows_checked, failed AS rows_failed, if(by_row, rate, NULL) AS pass_rate,
       if(failed = 0, 'PASS', severity) AS status, if(by_row, 100, 0)::decimal(5, 2) AS threshold
FROM rated
