-- Each insert and removal once, without the old images of updates.
SELECT DISTINCT * FROM station_changes WHERE cdc_action = 'INSERT' OR (cdc_action = 'DELETE' AND NOT is_update)
