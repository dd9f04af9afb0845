SELECT row_number() OVER (ORDER BY count(*) DESC, make) AS rank_no, make, count(*) AS total_registrations
FROM ${registrations_fact}
WHERE make IS NOT NULL
GROUP BY make
QUALIFY rank_no <= 10
