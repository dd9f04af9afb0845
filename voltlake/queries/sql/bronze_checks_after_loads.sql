FROM ${dq_bronze_registrations raw_registrations=bronze_after_ingest registration_files_stage=newly_staged}
UNION ALL
FROM ${dq_bronze_stations station_state=station_merge}
