-- Bronze rows with their uncleaned fields. DuckDB counts list positions from 1.
SELECT *,
       raw_data[9] AS vin, raw_data[10] AS county, raw_data[11] AS city, raw_data[12] AS state,
       raw_data[13] AS zip_code, raw_data[14] AS model_year, raw_data[15] AS make, raw_data[16] AS model,
       raw_data[17] AS ev_type, raw_data[18] AS cafv_eligibility, raw_data[19] AS electric_range,
       raw_data[20] AS base_msrp, raw_data[21] AS legislative_district, raw_data[22] AS dol_vehicle_id,
       raw_data[23] AS vehicle_location, raw_data[24] AS electric_utility, raw_data[25] AS census_tract
FROM ${raw_registrations}
