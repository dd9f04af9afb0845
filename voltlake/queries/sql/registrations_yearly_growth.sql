WITH years AS (
    SELECT model_year, count(*) AS registrations, count(*) FILTER (ev_type_short = 'BEV') AS bev_count,
           count(DISTINCT make) AS unique_makes, count(DISTINCT model) AS unique_models,
           avg(electric_range) AS avg_range, count(*) FILTER (is_cafv_eligible) AS cafv_eligible
    FROM ${registrations_fact}
    WHERE model_year BETWEEN 2010 AND 2025
    GROUP BY model_year
), compared AS (
    SELECT years.*, earlier.registrations AS base, years.registrations - earlier.registrations AS change
    FROM years ASOF LEFT JOIN years AS earlier ON years.model_year > earlier.model_year
)
SELECT model_year, registrations, bev_count, registrations - bev_count AS phev_count,
       base AS prev_year_registrations,
       sign(change) * ((2000 * abs(change) + base) // (2 * base)) / 10 AS yoy_growth_pct,
       unique_makes, unique_models, avg_range, cafv_eligible
FROM compared
