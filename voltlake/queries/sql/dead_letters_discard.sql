SELECT dlq_id, layer, source_table, failed_check, quarantined_at, redriven_at, redriven_by,
       if(discarded_now, 'DISCARDED', status) AS status, discarded_now
FROM (
    SELECT *, (status = 'QUARANTINED' AND quarantined_at + INTERVAL 180 DAY < TIMESTAMP '2026-06-01 00:00:00') IS TRUE
                  AS discarded_now
    FROM dead_letters
)
