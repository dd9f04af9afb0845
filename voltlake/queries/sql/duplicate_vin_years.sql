SELECT vin, model_year, count(*) AS n_records, count(DISTINCT source_file_name) AS n_files,
       count(DISTINCT dol_vehicle_id) AS n_vehicle_ids
FROM ${raw_fields}
WHERE vin IS NOT NULL
GROUP BY vin, model_year
HAVING n_records > 1
