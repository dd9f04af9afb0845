WITH swept AS (
    FROM ${dq_bronze_registrations} UNION ALL FROM ${dq_bronze_stations} UNION ALL FROM ${dq_silver_registrations}
)
SELECT row_number() OVER (ORDER BY checked_at DESC NULLS LAST, check_name, table_name, layer, check_type,
                                   rows_failed NULLS LAST, status) AS rank_no,
       check_name, table_name, layer, check_type, rows_failed, status, checked_at
FROM (FROM dq_history UNION ALL BY NAME SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS checked_at FROM swept)
QUALIFY rank_no <= 30
