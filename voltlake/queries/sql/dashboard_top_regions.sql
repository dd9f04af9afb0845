SELECT row_number() OVER (ORDER BY total_evs DESC, state NULLS LAST, county NULLS LAST, city NULLS LAST) AS rank_no,
       state, county, city, total_evs, bev_count, phev_count, bev_percentage, cafv_eligible_pct
FROM ${registrations_by_region}
QUALIFY rank_no <= 20
