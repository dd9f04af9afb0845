-- Vehicles and charging per place, with ports added up over all pairs.
SELECT state, county, city, count(DISTINCT vin) AS vehicles, count(DISTINCT station_id) AS stations,
       sum(num_ports)::bigint AS ports, max(power_level_kw) AS power,
       list_sort(list_distinct(list(network))) AS networks
FROM ${vehicle_station_pairs}
GROUP BY ALL
