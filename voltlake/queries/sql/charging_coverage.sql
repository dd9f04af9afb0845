SELECT state, county, city, vehicles AS total_evs, stations AS charging_stations, ports AS total_charging_ports,
       ((20 * vehicles + station_divisor) // (2 * station_divisor)) / 10 AS evs_per_station,
       ((20 * vehicles + port_divisor) // (2 * port_divisor)) / 10 AS evs_per_port,
       power AS max_power_kw, networks AS networks_available,
       CASE WHEN stations = 0 THEN 'No Coverage'
            WHEN vehicles > 50 * port_divisor THEN 'Under-served'
            WHEN vehicles > 20 * port_divisor THEN 'Moderate'
            ELSE 'Well-served' END AS coverage_status
FROM (
    SELECT *, if(stations < 1, 1, stations) AS station_divisor, if(ports < 1, 1, ports) AS port_divisor
    FROM ${place_totals}
)
