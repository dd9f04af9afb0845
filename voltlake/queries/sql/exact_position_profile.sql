SELECT position::int AS position, count(*) AS present_rows, count(*) - count(value) AS null_values,
       count(*) FILTER (value = '') AS empty_values, max(length(value))::int AS max_length,
       count(DISTINCT value) AS approx_distinct
FROM (SELECT generate_subscripts(raw_data, 1) - 1 AS position, unnest(raw_data) AS value FROM raw_registrations)
GROUP BY position
