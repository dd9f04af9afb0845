WITH gate AS (
    SELECT coalesce(list(check_name ORDER BY check_name), []) AS failed_checks
    FROM (
        FROM ${bronze_checks_after_loads}
        UNION ALL
        FROM ${dq_silver_registrations raw_registrations=bronze_after_ingest}
    )
    WHERE status = 'FAIL'
)
SELECT table_name,
       len(failed_checks) = 0
           OR table_name IN ('raw_registrations', 'station_state', 'registrations_silver', 'stations_silver')
           AS published,
       if(published, row_count, NULL) AS row_count, failed_checks
FROM (SELECT *, (FROM gate) AS failed_checks FROM ${hourly_run_restart})
