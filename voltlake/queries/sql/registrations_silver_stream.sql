SELECT * FROM ${registrations_silver}
