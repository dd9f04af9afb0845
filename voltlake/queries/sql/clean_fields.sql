-- Every bronze row that has a VIN, typed and cleaned, with its place in load order (1 is the latest).
SELECT vin,
       upper(trim(county, ' ')) AS county,
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(city, ' ')), '[^\t-\r -&(-/:-@\[-`{-~]+|(?s:.)|^$'),
           lambda word: upper(word[1]) || word[2:]), '') AS city,
       upper(state) AS state,
       zip_code,
       CASE WHEN regexp_full_match(model_year, ' *[+-]?[0-9]+([.][0-9]+)? *')
            THEN try_cast(try_cast(model_year AS decimal(38, 0)) AS bigint) END AS model_year,
       upper(trim(make, ' ')) AS make,
       upper(trim(model, ' ')) AS model,
       ev_type,
       cafv_eligibility,
       nullif(CASE WHEN regexp_full_match(electric_range, ' *[+-]?[0-9]+([.][0-9]+)? *')
            THEN try_cast(try_cast(electric_range AS decimal(38, 0)) AS bigint) END, 0) AS electric_range,
       nullif(CASE WHEN regexp_full_match(base_msrp, ' *[+-]?[0-9]+([.][0-9]+)? *')
            THEN try_cast(try_cast(base_msrp AS decimal(38, 0)) AS bigint) END, 0) AS base_msrp,
       CASE WHEN regexp_full_match(legislative_district, ' *[+-]?[0-9]+([.][0-9]+)? *')
            THEN try_cast(try_cast(legislative_district AS decimal(38, 0)) AS bigint) END AS legislative_district,
       dol_vehicle_id, vehicle_location, electric_utility, census_tract, source_file_name, loaded_at,
       raw.model_year AS raw_year,
       row_number() OVER (
           ORDER BY loaded_at DESC NULLS LAST, source_file_name DESC, source_file_row DESC,
                    list_transform(raw_data, lambda value: coalesce('1' || value, '0')) DESC) AS recency
FROM ${raw_fields} AS raw
WHERE vin IS NOT NULL
