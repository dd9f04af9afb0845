SELECT * FROM ${stations_dimension station_state=station_merge}
