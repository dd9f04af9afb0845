SELECT * FROM ${station_merge station_changes=captured_feed}
