SELECT model_year, ev_type_short, list(electric_range ORDER BY electric_range) AS ranges
FROM ${registrations_fact}
WHERE model_year BETWEEN 2010 AND 2025 AND electric_range IS NOT NULL
GROUP BY ALL
