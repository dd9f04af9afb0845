WITH lines AS (
    SELECT status, count(*) AS times, format('{}: {} on {} ({} times)', status, check_name, table_name, times) AS line,
           row_number() OVER (ORDER BY status, times DESC, check_name, table_name) AS line_no
    FROM ${dq_alerts}
    GROUP BY status, check_name, table_name
)
SELECT TIMESTAMP '2026-06-01 00:00:00' AS run_time,
       format('Data quality: {} failures, {} warnings',
              sum(if(status = 'FAIL', times, 0)), sum(if(status = 'WARN', times, 0))) AS subject,
       string_agg(line, chr(10) ORDER BY line_no) AS body
FROM lines
HAVING count(*) > 0
