SELECT * FROM dead_letters WHERE status = 'QUARANTINED' AND layer IN ('BRONZE', 'SILVER')
