SELECT * FROM ${station_merge station_changes=reviving_changes}
