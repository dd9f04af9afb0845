-- Every registration beside every station of its city, or beside nulls if there is none.
SELECT vehicle.state, vehicle.county, vehicle.city, vin, station_id, num_ports, power_level_kw, network
FROM ${registrations_fact} AS vehicle
LEFT JOIN ${stations_dimension} AS station
    ON station.state = vehicle.state AND upper(station.city) = upper(vehicle.city)
