WITH queued AS (
    SELECT failed_check,
           CASE WHEN NOT json_valid(raw_record) THEN NULL
                WHEN json_type(raw_record) = 'ARRAY'
                     AND list_has_all(['VARCHAR', 'NULL'], json_type(raw_record, '$[*]'))
                THEN json_extract_string(raw_record, '$[*]') END AS record
    FROM dead_letters
    WHERE source_table = 'raw_registrations'
)
SELECT failed_check,
       if(failed_check = 'NULL_VIN_CHECK', 'VIN is NULL or empty', 'Make is NULL or empty') AS failure_reason,
       source_file_name, source_file_row, loaded_at, raw_data,
       EXISTS (FROM queued WHERE queued.failed_check = failure.failed_check AND record IS NOT DISTINCT FROM raw_data)
           AS already_queued
FROM (SELECT *, unnest(failed_checks) AS failed_check FROM ${registrations_split_valid}) AS failure
