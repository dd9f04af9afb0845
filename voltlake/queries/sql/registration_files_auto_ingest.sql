SELECT * FROM ${registration_files_load}
WHERE source_file_name NOT IN (SELECT source_file_name FROM raw_registrations)
