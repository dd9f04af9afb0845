-- The listing of the landing area, except for the size of compressed files.
SELECT file_name,
       CASE WHEN contains(file_name, '/') THEN split_part(file_name, '/', 1) END AS source,
       CASE WHEN is_dated THEN split_part(file_name, '/', 2)::int END AS folder_year,
       CASE WHEN is_dated THEN split_part(file_name, '/', 3)::int END AS folder_month,
       ends_with(file_name, '.gz') AS is_gzip,
       CASE WHEN NOT is_gzip THEN strlen(content) END AS size_bytes
FROM (SELECT *, regexp_full_match(file_name, '[^/]+/[0-9]{4}/[0-9]{2}/[^/]+') AS is_dated FROM ${landed_files})
