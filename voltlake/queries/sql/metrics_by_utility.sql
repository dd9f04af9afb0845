SELECT state, electric_utility, legislative_district, count(*) AS registrations,
       count(*) FILTER (is_cafv_eligible) AS cafv_eligible_count, count(DISTINCT make) AS unique_makes,
       avg(electric_range) AS avg_range, avg(base_msrp) AS avg_msrp,
       ((20000 * count(*) + market) // (2 * market)) / 100 AS market_share_pct
FROM (SELECT *, count(*) OVER () AS market FROM ${registrations_fact} WHERE ev_type_short = 'BEV')
GROUP BY state, electric_utility, legislative_district, market
