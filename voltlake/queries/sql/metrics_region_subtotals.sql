-- Percentages are rounded half up in integers: (2 * scale * part + whole) // (2 * whole).
SELECT CASE grouping(state, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'all' END
           AS level,
       state, county, city,
       count(*) AS total_evs,
       count(*) FILTER (ev_type_short = 'BEV') AS bev_count,
       total_evs - bev_count AS phev_count,
       ((2000 * bev_count + total_evs) // (2 * total_evs)) / 10 AS bev_percentage,
       count(*) FILTER (is_cafv_eligible) AS cafv_eligible_count,
       ((2000 * cafv_eligible_count + total_evs) // (2 * total_evs)) / 10 AS cafv_eligible_pct,
       avg(electric_range) AS avg_electric_range,
       count(DISTINCT make) AS unique_manufacturers,
       count(DISTINCT model) AS unique_models
FROM ${registrations_fact}
GROUP BY ROLLUP (state, county, city)
HAVING total_evs > 0
