WITH headers AS (
    SELECT source_file_name, doc_index, len(records) AS record_count,
           json_extract_string(document, '$.meta.columns[*]') AS header,
           ['vin', 'county', 'city', 'state', 'zip_code', 'model_year', 'make', 'model', 'ev_type',
            'cafv_eligibility', 'electric_range', 'base_msrp', 'legislative_district', 'dol_vehicle_id',
            'vehicle_location', 'electric_utility', 'census_tract'] AS fields
    FROM ${staged_documents}
    WHERE NOT is_corrupt AND list_distinct(json_type(document, '$.meta.columns[*]')) = ['VARCHAR']
)
SELECT source_file_name, doc_index, record_count,
       list_filter(fields, lambda name, place: list_position(header, name) <> place + 8) AS moved_fields,
       list_filter(fields, lambda name: NOT list_contains(header, name)) AS missing_fields
FROM headers
WHERE len(moved_fields) + len(missing_fields) > 0
