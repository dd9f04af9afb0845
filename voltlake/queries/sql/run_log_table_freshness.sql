SELECT target_table,
       max(if(status IN ('SUCCESS', 'SKIPPED'), ended_at, NULL)) AS current_at,
       max(if(status = 'FAILED', coalesce(ended_at, started_at), NULL)) AS last_failed_at,
       coalesce(current_at < TIMESTAMP '2026-05-31 23:00:00', true) AS is_stale,
       coalesce(last_failed_at >= current_at, last_failed_at IS NOT NULL) AS is_failing
FROM (SELECT *, if(completed_at <= TIMESTAMP '2026-06-01 00:00:00', completed_at, NULL) AS ended_at FROM run_events)
WHERE target_table IS NOT NULL AND coalesce(ended_at, started_at) <= TIMESTAMP '2026-06-01 00:00:00'
GROUP BY target_table
