SELECT model_year, is_leader, count(*) AS registrations, count(*) FILTER (ev_type_short = 'BEV') AS bev_count,
       count(DISTINCT model) AS unique_models, avg(electric_range) AS avg_range,
       ((20000 * count(*) + year_total) // (2 * year_total)) / 100 AS year_share_pct
FROM (
    SELECT *, count(*) OVER (PARTITION BY model_year) AS year_total,
           coalesce(make = (SELECT make FROM ${dashboard_top_makes} WHERE rank_no = 1), false) AS is_leader
    FROM ${registrations_fact}
    WHERE model_year BETWEEN 2010 AND 2025
)
GROUP BY model_year, is_leader, year_total
