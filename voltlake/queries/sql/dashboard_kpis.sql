SELECT (SELECT count(*) FROM ${registrations_fact}) AS total_evs,
       (SELECT format('{:,}', count(*)) FROM ${registrations_fact}) AS total_evs_text,
       round_even(1000 * sum(bev_count) / sum(registrations), 0) / 10 AS bev_share_pct,
       round_even(max(yoy_growth_pct), 0) AS peak_growth_pct,
       round_even(avg(avg_range), 0) AS avg_range_miles
FROM ${registrations_yearly_growth}
