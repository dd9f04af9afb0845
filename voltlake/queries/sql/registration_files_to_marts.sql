SELECT * FROM ${registrations_by_make_model raw_registrations=bronze_after_ingest}
