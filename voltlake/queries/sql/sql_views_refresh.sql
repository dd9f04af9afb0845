SELECT phase, state, charging_tier, count(*) AS stations, sum(num_ports)::bigint AS ports
FROM (
    SELECT 'before' AS phase, * FROM ${stations_dimension}
    UNION ALL
    SELECT 'after', * FROM ${stations_dimension station_state=station_merge}
)
GROUP BY ALL
