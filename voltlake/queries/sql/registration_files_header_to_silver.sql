SELECT * FROM ${registrations_silver raw_registrations=bronze_bound_by_header}
