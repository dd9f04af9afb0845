SELECT source_file_name, source_file_row, loaded_at, raw_data FROM raw_registrations
UNION ALL
SELECT 'redrive', dlq_id, TIMESTAMP '2026-06-01 00:00:00', returned_record
FROM ${dead_letters_redrive}
WHERE returned_record IS NOT NULL
