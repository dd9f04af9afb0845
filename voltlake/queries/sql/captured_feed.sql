-- An overwrite for each source row that has no active mirror or a differing one, and a removal for what is gone.
WITH active AS (
    SELECT * EXCLUDE (merged_at, is_deleted) FROM station_state WHERE NOT is_deleted AND station_id IS NOT NULL
)
SELECT 1 AS change_seq, 'INSERT' AS cdc_action, true AS is_update, * FROM station_source
WHERE station_id NOT IN (SELECT station_id FROM active)
   OR station_id IN (SELECT station_id FROM (FROM active EXCEPT FROM station_source))
UNION ALL
SELECT 1, 'DELETE', false, * FROM active ANTI JOIN station_source USING (station_id)
