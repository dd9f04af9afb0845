SELECT dq_id, layer, row_number() OVER (PARTITION BY layer ORDER BY checked_at DESC NULLS LAST, dq_id DESC) AS rank_no,
       check_name, table_name, check_type, rows_failed, status, checked_at
FROM dq_history
QUALIFY rank_no <= 30
