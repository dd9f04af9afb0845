SELECT * FROM ${charging_coverage place_totals=place_totals_ports_once}
