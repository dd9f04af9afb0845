WITH limits (field, max_length) AS (
    VALUES ('vin', 10), ('zip_code', 10), ('model_year', NULL), ('ev_type', 100), ('cafv_eligibility', 200),
           ('electric_range', NULL), ('base_msrp', NULL), ('legislative_district', NULL), ('dol_vehicle_id', 20),
           ('vehicle_location', 200), ('electric_utility', 200), ('census_tract', 20)
), cells AS (
    UNPIVOT ${raw_fields}
    ON COLUMNS(* EXCLUDE (source_file_name, source_file_row, loaded_at, raw_data)) INTO NAME field VALUE raw_value
)
SELECT source_file_name, source_file_row, loaded_at, field, raw_value,
       if(max_length IS NULL, 'NOT_A_NUMBER', 'TOO_LONG') AS problem
FROM cells JOIN limits USING (field)
WHERE if(max_length IS NULL,
         NOT regexp_full_match(raw_value, ' *[+-]?[0-9]+([.][0-9]+)? *')
             OR try_cast(try_cast(raw_value AS decimal(38, 0)) AS bigint) IS NULL,
         length(raw_value) > max_length)
