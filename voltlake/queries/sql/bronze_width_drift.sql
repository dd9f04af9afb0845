SELECT source_file_name, loaded_at, count(*) AS records,
       count(*) FILTER (width < 25) AS short_records, count(*) FILTER (width > 25) AS wide_records,
       min(width) AS min_width, max(width) AS max_width,
       first(width ORDER BY frequency DESC, width) AS usual_width, usual_width <> 25 AS has_drifted
FROM (
    SELECT *, len(raw_data)::int AS width, count(*) OVER (PARTITION BY source_file_name, loaded_at, width) AS frequency
    FROM raw_registrations
)
GROUP BY source_file_name, loaded_at
