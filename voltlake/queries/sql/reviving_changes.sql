-- The feed with every insert counted as an update.
SELECT * REPLACE (is_update OR cdc_action = 'INSERT' AS is_update) FROM station_changes
