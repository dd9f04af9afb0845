SELECT DISTINCT state, loaded_at::date AS load_date, count(*) OVER same_day AS records,
       count(DISTINCT vin) OVER same_day AS approx_vins_day,
       count(DISTINCT vin) OVER (PARTITION BY state ORDER BY load_date) AS approx_vins_to_date
FROM ${clean_fields}
WHERE loaded_at IS NOT NULL
WINDOW same_day AS (PARTITION BY state, load_date)
