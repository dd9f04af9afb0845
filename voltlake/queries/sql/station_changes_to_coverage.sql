SELECT * FROM ${charging_coverage station_state=station_merge}
