SELECT make, model, ev_type_short, count(*) AS total_registrations,
       count(DISTINCT state) AS states_present, count(DISTINCT county) AS counties_present,
       avg(electric_range) AS avg_range, avg(base_msrp) AS avg_msrp,
       min(model_year) AS earliest_year, max(model_year) AS latest_year,
       ((20000 * count(*) + market) // (2 * market)) / 100 AS market_share_pct
FROM (SELECT *, count(*) OVER () AS market FROM ${registrations_fact})
GROUP BY make, model, ev_type_short, market
