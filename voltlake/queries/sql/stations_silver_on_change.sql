SELECT * FROM ${stations_silver station_state=station_merge}
