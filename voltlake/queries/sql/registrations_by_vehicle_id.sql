SELECT * EXCLUDE (raw_year, recency)
FROM ${clean_fields}
WHERE dol_vehicle_id <> ''
QUALIFY recency = min(recency) OVER (PARTITION BY dol_vehicle_id)
