SELECT * FROM ${registrations_silver raw_registrations=bronze_after_redrive}
