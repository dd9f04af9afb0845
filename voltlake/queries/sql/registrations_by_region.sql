SELECT * EXCLUDE (level) FROM ${metrics_region_subtotals} WHERE level = 'city'
