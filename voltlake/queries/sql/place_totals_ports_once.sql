-- Vehicles and charging per place, with each station's ports taken from one pair only.
SELECT state, county, city, count(DISTINCT vin) AS vehicles, count(DISTINCT station_id) AS stations,
       (sum(num_ports) FILTER (pair_no = 1))::bigint AS ports, max(power_level_kw) AS power,
       list_sort(list_distinct(list(network))) AS networks
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY state, county, city, station_id ORDER BY num_ports DESC NULLS LAST) AS pair_no
    FROM ${vehicle_station_pairs}
)
GROUP BY ALL
