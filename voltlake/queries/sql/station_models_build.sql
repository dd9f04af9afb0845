WITH tests (test_name, column_name) AS (
    VALUES ('not_null', 'station_id'), ('not_null', 'station_name'), ('not_null', 'city'), ('not_null', 'state'),
           ('not_null', 'power_level_kw'), ('not_null', 'zip_code'), ('unique', 'station_id'),
           ('accepted_values', 'state')
), counted AS (
    SELECT test_name, column_name,
           if(test_name = 'not_null', coalesce(max(n_records), 0), count(n_records)) AS failures
    FROM tests LEFT JOIN ${station_test_failures} USING (test_name, column_name)
    GROUP BY test_name, column_name
)
SELECT *, failures <> 0 AS should_warn, failures <> 0 AS should_error, max(failures) OVER () = 0 AS dimension_built
FROM counted
