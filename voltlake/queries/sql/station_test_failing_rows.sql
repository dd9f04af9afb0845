SELECT test_name, column_name, failing_value, station.*
FROM ${stations_silver} AS station
JOIN ${station_test_failures} ON (to_json(station) ->> column_name) IS NOT DISTINCT FROM failing_value
