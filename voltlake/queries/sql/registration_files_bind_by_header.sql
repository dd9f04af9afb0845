SELECT source_file_name, doc_index, source_file_row, header IS NOT NULL AS has_header,
       raw_data[if(has_header, list_position(header, 'vin'), 9)] AS vin,
       raw_data[if(has_header, list_position(header, 'county'), 10)] AS county,
       raw_data[if(has_header, list_position(header, 'city'), 11)] AS city,
       raw_data[if(has_header, list_position(header, 'state'), 12)] AS state,
       raw_data[if(has_header, list_position(header, 'zip_code'), 13)] AS zip_code,
       raw_data[if(has_header, list_position(header, 'model_year'), 14)] AS model_year,
       raw_data[if(has_header, list_position(header, 'make'), 15)] AS make,
       raw_data[if(has_header, list_position(header, 'model'), 16)] AS model,
       raw_data[if(has_header, list_position(header, 'ev_type'), 17)] AS ev_type,
       raw_data[if(has_header, list_position(header, 'cafv_eligibility'), 18)] AS cafv_eligibility,
       raw_data[if(has_header, list_position(header, 'electric_range'), 19)] AS electric_range,
       raw_data[if(has_header, list_position(header, 'base_msrp'), 20)] AS base_msrp,
       raw_data[if(has_header, list_position(header, 'legislative_district'), 21)] AS legislative_district,
       raw_data[if(has_header, list_position(header, 'dol_vehicle_id'), 22)] AS dol_vehicle_id,
       raw_data[if(has_header, list_position(header, 'vehicle_location'), 23)] AS vehicle_location,
       raw_data[if(has_header, list_position(header, 'electric_utility'), 24)] AS electric_utility,
       raw_data[if(has_header, list_position(header, 'census_tract'), 25)] AS census_tract
FROM ${staged_records}
