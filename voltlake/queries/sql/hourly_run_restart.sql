SELECT 'raw_registrations' AS table_name, count(*) AS row_count
FROM ${bronze_after_ingest}
UNION ALL SELECT 'station_state', count(*)
FROM ${station_merge}
UNION ALL SELECT 'registrations_silver', count(*)
FROM ${registrations_silver raw_registrations=bronze_after_ingest}
UNION ALL SELECT 'registrations_fact', count(*)
FROM ${registrations_fact raw_registrations=bronze_after_ingest}
UNION ALL SELECT 'registrations_by_region', count(*)
FROM ${registrations_by_region raw_registrations=bronze_after_ingest}
UNION ALL SELECT 'registrations_by_make_model', count(*)
FROM ${registrations_by_make_model raw_registrations=bronze_after_ingest}
UNION ALL SELECT 'registrations_yearly_growth', count(*)
FROM ${registrations_yearly_growth raw_registrations=bronze_after_ingest}
UNION ALL SELECT 'stations_silver', count(*)
FROM ${stations_silver station_state=station_merge}
UNION ALL SELECT 'stations_dimension', count(*)
FROM ${stations_dimension station_state=station_merge}
UNION ALL SELECT 'charging_coverage', count(*)
FROM ${charging_coverage raw_registrations=bronze_after_ingest station_state=station_merge}
