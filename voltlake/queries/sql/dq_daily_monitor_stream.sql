SELECT loaded_at::date AS load_date, count(*) AS rows_checked,
       count(*) FILTER (coalesce(vin, '') = '') AS blank_vins,
       count(*) FILTER (coalesce(make, '') = '') AS blank_makes,
       (((20000 * (rows_checked - blank_makes) + rows_checked) // (2 * rows_checked)) / 100)::decimal(5, 2)
           AS make_pass_rate,
       if(make_pass_rate >= 95, 'PASS', if(make_pass_rate >= 90, 'WARN', 'FAIL')) AS make_status,
       if(blank_vins > 0, 'WARN', 'PASS') AS vin_status
FROM ${raw_fields}
GROUP BY load_date
