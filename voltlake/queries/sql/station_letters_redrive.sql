WITH latest_fixes AS (
    SELECT dlq_id, fix_id, try_cast(fixed_record AS json) -> '$.POWER_LEVEL_KW' AS fixed
    FROM dead_letter_fixes
    QUALIFY row_number() OVER (PARTITION BY dlq_id ORDER BY submitted_at DESC NULLS LAST, fix_id DESC) = 1
), letters AS (
    SELECT *, if(json_type(named) IN ('BIGINT', 'UBIGINT'), try_cast(named AS bigint), NULL) AS station_id
    FROM (SELECT *, try_cast(raw_record AS json) -> '$.STATION_ID' AS named FROM dead_letters)
    WHERE source_table = 'station_state'
), judged AS (
    SELECT letters.*,
           CASE WHEN fix_id IS NULL THEN power_level_kw
                WHEN json_type(fixed) IN ('BIGINT', 'UBIGINT') THEN try_cast(fixed AS bigint) END AS kilowatts,
           letters.status = 'QUARANTINED' AND kilowatts BETWEEN 1 AND 500 AND is_active AS passes
    FROM letters
    LEFT JOIN latest_fixes USING (dlq_id)
    LEFT JOIN station_source USING (station_id)
    LEFT JOIN (SELECT DISTINCT station_id, true AS is_active FROM station_state WHERE NOT is_deleted) USING (station_id)
), powers AS (
    SELECT station_id, max(coalesce(corrected, power_level_kw)) AS dimension_power_kw
    FROM station_state
    LEFT JOIN (SELECT station_id, arg_max(kilowatts, dlq_id) AS corrected FROM judged WHERE passes GROUP BY ALL)
        USING (station_id)
    WHERE NOT is_deleted AND coalesce(corrected, power_level_kw) BETWEEN 1 AND 500
    GROUP BY ALL
)
SELECT dlq_id, station_id, if(passes, 'REDRIVEN', status) AS status,
       if(passes, TIMESTAMP '2026-06-01 00:00:00', redriven_at) AS redriven_at,
       if(passes, 'data_steward', redriven_by) AS redriven_by, dimension_power_kw
FROM judged LEFT JOIN powers USING (station_id)
