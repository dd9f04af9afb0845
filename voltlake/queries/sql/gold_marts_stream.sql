SELECT region.*, charging_stations, max_power_kw, coverage_status
FROM ${registrations_by_region} AS region
JOIN ${station_changes_to_coverage} AS coverage
    ON region.state IS NOT DISTINCT FROM coverage.state
    AND region.county IS NOT DISTINCT FROM coverage.county
    AND region.city IS NOT DISTINCT FROM coverage.city
