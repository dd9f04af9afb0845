-- The staged documents of files that bronze does not know yet.
SELECT * FROM ${registration_files_stage}
WHERE source_file_name NOT IN (SELECT source_file_name FROM raw_registrations)
