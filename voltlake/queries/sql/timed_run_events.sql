-- The audit log's rows without their generated ids.
SELECT *, date_diff('second', started_at, completed_at) AS duration_seconds, 'etl_service' AS executed_by
FROM run_events
