WITH demand AS (
    SELECT state, trim(zip_code, ' ')[:5] AS zip5, count(DISTINCT vin) AS vehicles
    FROM ${registrations_fact} GROUP BY ALL
), supply AS (
    SELECT state, trim(zip_code, ' ')[:5] AS zip5, station_id, max(num_ports) AS num_ports
    FROM ${stations_dimension} GROUP BY ALL
), areas AS (
    SELECT state, zip5, vehicles, count(station_id) AS stations, sum(num_ports)::bigint AS ports,
           if(ports < 1, 1, ports) AS port_divisor
    FROM demand LEFT JOIN supply USING (state, zip5)
    GROUP BY state, zip5, vehicles
)
SELECT state, zip5, vehicles AS total_evs, stations AS charging_stations, ports AS total_charging_ports,
       ((20 * vehicles + port_divisor) // (2 * port_divisor)) / 10 AS evs_per_port,
       CASE WHEN stations = 0 THEN 'No Coverage'
            WHEN vehicles > 50 * port_divisor THEN 'Under-served'
            WHEN vehicles > 20 * port_divisor THEN 'Moderate'
            ELSE 'Well-served' END AS coverage_status
FROM areas
