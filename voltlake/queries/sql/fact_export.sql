SELECT * FROM ${registrations_fact}
