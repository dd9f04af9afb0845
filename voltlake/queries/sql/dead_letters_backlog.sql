SELECT layer, source_table, failed_check, count(*) AS letters, count(*) FILTER (is_open) AS open_letters,
       count(*) FILTER (status = 'REDRIVEN') AS redriven_letters,
       count(*) FILTER (status = 'DISCARDED') AS discarded_letters,
       count(DISTINCT raw_record) FILTER (is_open) AS open_records,
       count(*) FILTER (is_open AND dlq_id IN (SELECT dlq_id FROM dead_letter_fixes)) AS open_with_fix,
       min(quarantined_at) FILTER (is_open) AS oldest_open_at,
       avg(epoch_us(redriven_at) - epoch_us(quarantined_at)) FILTER (status = 'REDRIVEN') / 3600e6
           AS avg_hours_to_redrive
FROM (SELECT *, status = 'QUARANTINED' AS is_open FROM dead_letters)
GROUP BY layer, source_table, failed_check
