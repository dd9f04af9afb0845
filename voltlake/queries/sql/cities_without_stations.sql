SELECT state, upper(city) AS city_upper, count(*) AS registrations, count(DISTINCT vin) AS total_evs
FROM ${registrations_fact} AS vehicle
ANTI JOIN ${stations_dimension} AS station
    ON station.state = vehicle.state AND upper(station.city) = upper(vehicle.city)
WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
