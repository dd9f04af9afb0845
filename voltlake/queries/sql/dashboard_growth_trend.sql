SELECT model_year, registrations, bev_count, phev_count, yoy_growth_pct, avg_range
FROM ${registrations_yearly_growth}
ORDER BY model_year
