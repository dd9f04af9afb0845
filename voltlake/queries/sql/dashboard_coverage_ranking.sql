SELECT row_number() OVER (ORDER BY evs_per_station DESC, state, city, county NULLS LAST) AS rank_no,
       city, state, total_evs, charging_stations, evs_per_station, coverage_status
FROM ${charging_coverage}
WHERE charging_stations > 0
