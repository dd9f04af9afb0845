SELECT make, count(*) AS total_registrations FROM ${registrations_fact} WHERE make IS NOT NULL GROUP BY make
