SELECT dq_id, check_name, table_name, layer, status, rows_failed, checked_at,
       status || ': ' || check_name || ' on ' || table_name
           || coalesce(' (' || rows_failed || ' failed)', '') AS message
FROM dq_history
WHERE status IN ('FAIL', 'WARN')
    AND checked_at BETWEEN TIMESTAMP '2026-05-31 23:00:00' AND TIMESTAMP '2026-06-01 00:00:00'
