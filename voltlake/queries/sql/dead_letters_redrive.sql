WITH latest_fixes AS (
    SELECT dlq_id,
           CASE WHEN NOT json_valid(fixed_record) THEN NULL
                WHEN json_type(fixed_record) = 'ARRAY'
                     AND list_has_all(['VARCHAR', 'NULL'], json_type(fixed_record, '$[*]'))
                THEN json_extract_string(fixed_record, '$[*]') END AS record
    FROM dead_letter_fixes
    QUALIFY row_number() OVER (PARTITION BY dlq_id ORDER BY submitted_at DESC NULLS LAST, fix_id DESC) = 1
), judged AS (
    SELECT *, status = 'QUARANTINED' AND source_table = 'raw_registrations' AND record[9] <> '' AND record[15] <> ''
                  AS passes
    FROM dead_letters LEFT JOIN latest_fixes USING (dlq_id)
)
SELECT dlq_id, if(passes, 'REDRIVEN', status) AS status,
       if(passes, TIMESTAMP '2026-06-01 00:00:00', redriven_at) AS redriven_at,
       if(passes, 'data_steward', redriven_by) AS redriven_by, if(passes, record, NULL) AS returned_record
FROM judged
