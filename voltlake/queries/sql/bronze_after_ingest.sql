SELECT * FROM raw_registrations
UNION ALL BY NAME
SELECT * FROM ${registration_files_auto_ingest}
