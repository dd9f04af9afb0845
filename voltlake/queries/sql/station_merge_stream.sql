SELECT * FROM ${station_merge}
