SELECT * FROM raw_registrations
UNION ALL BY NAME
SELECT source_file_name, source_file_row, TIMESTAMP '2026-06-01 00:00:00' AS loaded_at,
       list_resize([]::varchar[], 8) || list_value(*COLUMNS(* EXCLUDE (
           source_file_name, doc_index, source_file_row, has_header))) AS raw_data
FROM ${registration_files_bind_by_header}
WHERE source_file_name NOT IN (SELECT source_file_name FROM raw_registrations)
