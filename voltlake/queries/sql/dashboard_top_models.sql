SELECT row_number() OVER (
           ORDER BY total_registrations DESC, make NULLS LAST, model NULLS LAST, ev_type_short) AS rank_no,
       make, model, ev_type_short, total_registrations, market_share_pct, avg_range
FROM ${registrations_by_make_model}
QUALIFY rank_no <= 15
