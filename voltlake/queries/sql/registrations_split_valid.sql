SELECT source_file_name, source_file_row, loaded_at, raw_data,
       if(len(failed_checks) = 0, 'clean', 'rejected') AS route, failed_checks
FROM (
    SELECT *, if(coalesce(vin, '') = '', ['NULL_VIN_CHECK'], [])
              || if(coalesce(make, '') = '', ['NULL_MAKE_CHECK'], []) AS failed_checks
    FROM ${raw_fields}
)
