SELECT *, count(*) OVER (PARTITION BY station_id) AS n_changes
FROM ${effective_changes}
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY station_id)
