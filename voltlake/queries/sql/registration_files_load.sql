SELECT source_file_name, source_file_row, TIMESTAMP '2026-06-01 00:00:00' AS loaded_at, raw_data
FROM ${staged_records}
