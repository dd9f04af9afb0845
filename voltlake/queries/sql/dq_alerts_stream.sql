SELECT date_trunc('hour', checked_at) AS hour_start, layer,
       count(*) FILTER (status = 'WARN') AS warnings, count(*) FILTER (status = 'FAIL') AS failures,
       list_sort(list(DISTINCT check_name)) AS check_names, max(checked_at) AS last_checked_at
FROM dq_history
WHERE status IN ('WARN', 'FAIL') AND checked_at IS NOT NULL
GROUP BY ALL
