SELECT * EXCLUDE (raw_year, recency)
FROM ${clean_fields}
QUALIFY recency = min(recency) OVER (PARTITION BY vin, raw_year)
