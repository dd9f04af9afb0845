SELECT station_id, 'station_state' AS source_table, 'RANGE_POWER_LEVEL_KW' AS failed_check,
       json_merge_patch('{}', json_object(
           'STATION_ID', station_id, 'STATION_NAME', station_name, 'POWER_LEVEL_KW', power_level_kw
       ))::varchar AS raw_record,
       'POWER_LEVEL_KW out of range (1-500): ' || power_level_kw AS failure_reason,
       TIMESTAMP '2026-06-01 00:00:00' AS quarantined_at, 'QUARANTINED' AS status
FROM station_state
WHERE NOT is_deleted AND power_level_kw NOT BETWEEN 1 AND 500
