SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS merged_at, false AS is_deleted
FROM ${station_request_obstacles}
WHERE obstacle IS NULL
