WITH results AS (
    SELECT *, status IN ('WARN', 'FAIL') AS is_bad, lead(checked_at) OVER by_time AS next_at,
           row_number() OVER by_time
               - row_number() OVER (PARTITION BY table_name, check_name, is_bad ORDER BY checked_at, dq_id) AS island
    FROM dq_history
    WHERE checked_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY table_name, check_name ORDER BY checked_at, dq_id)
)
SELECT first(dq_id ORDER BY checked_at, dq_id) AS first_dq_id, table_name, check_name,
       min(checked_at) AS started_at, max(checked_at) AS last_bad_at, count(*) AS bad_results,
       min(status) AS worst_status, last(next_at ORDER BY checked_at, dq_id) AS recovered_at
FROM results
WHERE is_bad
GROUP BY table_name, check_name, island
