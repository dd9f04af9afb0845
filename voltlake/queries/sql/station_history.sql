SELECT change_seq AS from_seq, lead(change_seq) OVER station AS to_seq,
       captured_at AS valid_from, lead(captured_at) OVER station AS valid_to, to_seq IS NULL AS is_current,
       * EXCLUDE (change_seq, cdc_action, is_update, captured_at)
FROM ${effective_changes}
WINDOW station AS (PARTITION BY station_id ORDER BY change_seq)
QUALIFY cdc_action = 'INSERT'
