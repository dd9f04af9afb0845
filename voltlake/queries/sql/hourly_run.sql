SELECT check_name, rows_checked, rows_failed, status, status <> 'PASS' AS alerted
FROM (
    FROM ${bronze_checks_after_loads}
    UNION ALL BY NAME
    FROM ${dq_comprehensive raw_registrations=bronze_after_ingest station_state=station_merge}
)
