WITH fates AS (
    SELECT source_file_name, loaded_at, 'bronze' AS fate
    FROM raw_registrations WHERE (raw_data[9] <> '' AND raw_data[15] <> '') IS NOT TRUE
    UNION ALL
    SELECT source_file_name, loaded_at,
           CASE WHEN recency > min(recency) OVER (PARTITION BY vin, raw_year) THEN 'superseded'
                WHEN state IS NULL OR model_year NOT BETWEEN 1900 AND 2030
                     OR electric_range NOT BETWEEN 0 AND 1000 THEN 'silver'
                WHEN ev_type IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')
                THEN 'published' ELSE 'gold' END
    FROM ${clean_fields raw_registrations=clean_bronze}
)
SELECT source_file_name, loaded_at, count(*) AS records, count(*) FILTER (fate = 'bronze') AS rejected_bronze,
       count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'silver') AS rejected_silver,
       count(*) FILTER (fate = 'gold') AS rejected_gold, count(*) FILTER (fate = 'published') AS published
FROM fates
GROUP BY ALL
