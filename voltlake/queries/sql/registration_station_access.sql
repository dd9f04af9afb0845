SELECT vin, model_year, dol_vehicle_id, vehicle.state, vehicle.city,
       count(DISTINCT station_id) AS stations,
       count(DISTINCT station_id) FILTER (charging_tier = 'DC Fast Charging') AS fast_stations,
       max(power_level_kw) AS max_power_kw,
       first(station_id ORDER BY power_level_kw DESC, station_id) AS best_station_id
FROM (SELECT *, row_number() OVER () AS row_no FROM ${registrations_fact}) AS vehicle
LEFT JOIN ${stations_dimension} AS station
    ON station.state = vehicle.state AND upper(station.city) = upper(vehicle.city)
GROUP BY row_no, vin, model_year, dol_vehicle_id, vehicle.state, vehicle.city
